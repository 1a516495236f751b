select attribute, from_value, to_value, count(*) as transitions, count(distinct customer_id) as customer_count,
    max(valid_from) as last_at
from (
    select
        new.customer_id, new.valid_from, unnest(['city', 'tier', 'is_deleted']) as attribute,
        unnest([old.city, old.tier, old.is_deleted::varchar]) as from_value,
        unnest([new.city, new.tier, new.is_deleted::varchar]) as to_value
    from $scd2_snapshot old
    join $scd2_snapshot new on new.customer_id = old.customer_id and new.valid_from = old.valid_to
)
where from_value is distinct from to_value
group by all
