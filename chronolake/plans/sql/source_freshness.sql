select
    entity, batch_no, max(updated_at) as newest_at, max(cutoff) as cutoff_at,
    (epoch_us(cutoff_at) - epoch_us(newest_at)) // 1000000 as lag_seconds,
    coalesce(newest_at >= cutoff_at, false) as ahead
from (
    select * from $valid_versions
    union all by name
    select unnest(['customers', 'orders', 'products']) as entity, batch_no, cutoff_at as cutoff from batch_calendar
)
group by entity, batch_no
