with facts as $facts_after_each_batch, batches as (
    select batch_no, lag(batch_no) over (order by batch_no) as previous from (select distinct batch_no from $raw_keys)
), contents as (
    select after, order_id, order_amount, to_json(struct_pack(*columns(* exclude (after))))::varchar as content
        from facts
)
select
    batch_no,
    count(new.order_id) filter (old.order_id is null) as inserted,
    count(*) filter (old.content != new.content) as restated,
    count(*) filter (old.content = new.content) as unchanged,
    coalesce(sum(new.order_amount), 0)::decimal(30, 2) as revenue
from batches
left join contents new on new.after = batch_no
left join contents old on old.after = previous and old.order_id = new.order_id
group by batch_no
