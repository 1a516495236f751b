select customer_city_at_order, count(*) as order_count, sum(order_amount)::decimal(30, 2) as revenue
from $fact_orders
group by all
