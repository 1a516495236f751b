select
    timezone('UTC', date_trunc('hour', timezone('UTC', updated_at))) as hour_start, count(*) as deliveries,
    count(distinct (order_id, updated_at)) as versions, count(distinct order_id) as order_count
from $clean_orders
group by all
