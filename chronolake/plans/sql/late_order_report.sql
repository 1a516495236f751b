select due_batch, arrival_batch, coalesce(arrival_batch > due_batch, false) as is_late,
    count(*) as order_count, sum(order_amount)::decimal(30, 2) as revenue
from (
    select order_id, order_amount,
        (select first(batch_no order by cutoff_at, batch_no) from batch_calendar
            where cutoff_at > ordered_at) as due_batch
    from $silver_orders
)
join (select order_id, min(batch_no) as arrival_batch from $clean_orders group by all) using (order_id)
group by all
