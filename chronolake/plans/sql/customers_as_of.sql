select batch_no, city, tier, count(*) filter (not is_deleted) as active_customers,
    count(*) filter (is_deleted) as deleted_customers
from batch_calendar
join $scd2_snapshot on valid_from <= cutoff_at and cutoff_at < coalesce(valid_to, 'infinity')
group by all
