with covering as (
    from stored_history where valid_to is null or valid_from < valid_to
), beginnings as (
    select customer_id, min(valid_from) as gap_from from stored_history group by all
    union
    select customer_id, valid_to from covering where valid_to is not null
), gaps as (
    select *, (
        select min(valid_from) from covering
        where covering.customer_id = beginnings.customer_id and valid_from > gap_from
    ) as gap_to
    from beginnings
    where customer_id is not null and not exists (
        from covering
        where covering.customer_id = beginnings.customer_id
            and valid_from <= gap_from and (valid_to is null or gap_from < valid_to)
    )
), all_orders as (
    from raw_orders union all by name from backfill_orders
)
select gaps.*, order_id, ordered_at, order_amount
from gaps
left join (with raw_orders as (from all_orders) select * from $silver_orders) orders
    on orders.customer_id = gaps.customer_id and gap_from <= ordered_at and coalesce(ordered_at < gap_to, true)
