select v.category as category_at_order, p.category as current_category, count(*) as order_count,
    sum(order_amount)::decimal(30, 2) as revenue
from $silver_orders o
left join $silver_products p on p.product_id = o.product_id
left join $product_versions v on v.product_id = o.product_id
    and v.valid_from <= o.ordered_at and o.ordered_at < coalesce(v.valid_to, 'infinity')
group by all
