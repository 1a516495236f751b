select city, (row_number() over (partition by city order by revenue desc, product_id))::int as place, * exclude (city)
from (
    select customer_city_at_order as city, product_id, product_name,
        sum(quantity)::bigint as units, sum(order_amount)::decimal(30, 2) as revenue
    from $fact_orders
    group by all
)
qualify place <= 5
