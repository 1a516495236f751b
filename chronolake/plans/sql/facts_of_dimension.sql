-- Silver orders joined to Silver products and to the table `dimension`.
select
    o.order_id, o.customer_id, o.product_id, o.ordered_at, o.quantity, o.unit_price, o.order_amount,
    p.product_name, p.category, v.customer_version_key, v.city as customer_city_at_order,
    v.tier as customer_tier_at_order
from $silver_orders o
left join $silver_products p on p.product_id = o.product_id
left join dimension v on $version_holds_order
