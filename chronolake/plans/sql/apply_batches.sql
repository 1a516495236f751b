with statuses as materialized (
    select *, max(batch_no) filter (status = 'applied') over (order by batch_no) as after from $batch_preflight
), applied as (
    select batch_no from statuses where status = 'applied'
), history as $history_of_applied_batches, totals as (
    select after, count(*) as facts, count(*) filter (tier is null or product_name is null) as unmatched,
        sum(order_amount) as amount
    from $facts_after_applied_batches
    group by all
)
select
    batch_no,
    case when status != 'applied' then status when unmatched > 0 then 'tests_failed' else 'passed' end as status,
    (select count(*) from history where history.batch_no <= statuses.batch_no) as history_rows,
    (select count(distinct customer_id) from history where history.batch_no <= statuses.batch_no) as current_customers,
    coalesce(facts, 0) as fact_rows,
    coalesce(unmatched, 0) as unmatched_facts,
    coalesce(amount, 0)::decimal(30, 2) as revenue
from statuses left join totals using (after)
