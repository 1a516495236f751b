with reports as (
    select after, $order_month as month, city, count(*) as orders, sum(order_amount) as revenue
    from $facts_after_each_batch
    group by all
), batches as (
    select batch_no, lag(batch_no) over (order by batch_no) as previous from (select distinct batch_no from $raw_keys)
)
select
    batch_no, month, city,
    sum(if(after = batch_no, 0, orders))::bigint as orders_before,
    sum(if(after = batch_no, orders, 0))::bigint as orders_after,
    sum(if(after = batch_no, 0, revenue))::decimal(30, 2) as revenue_before,
    sum(if(after = batch_no, revenue, 0))::decimal(30, 2) as revenue_after
from batches join reports on after in (batch_no, previous)
group by batch_no, month, city
having orders_before != orders_after or revenue_before != revenue_after
