select customer_id, city, tier, is_deleted, min(valid_from) as valid_from,
    last(valid_to order by valid_from) as valid_to, count(*) as versions
from (
    select *, row_number() over (partition by customer_id order by valid_from)
        - row_number() over (partition by customer_id, city, tier, is_deleted order by valid_from) as run
    from $scd2_snapshot
)
group by customer_id, city, tier, is_deleted, run
