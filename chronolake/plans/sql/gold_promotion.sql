with applied as materialized (
    select batch_no from $batch_preflight where status = 'applied'
), facts as $facts_after_applied_batches
select after as batch_no, city as customer_city_at_order, count(*) as order_count,
    sum(order_amount)::decimal(30, 2) as revenue
from facts
where after = (
    select max(batch_no) from applied
    where batch_no not in (select after from facts where tier is null or product_name is null)
)
group by all
