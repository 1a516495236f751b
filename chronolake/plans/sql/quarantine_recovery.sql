select
    entity, business_key, rejected_rows, last_rejected_batch,
    min(batch_no) filter (batch_no > last_rejected_batch) as recovered_batch,
    case when recovered_batch is not null then 'recovered' when count(batch_no) = 0
        then 'never_valid' else 'pending' end as status
from (
    select entity, business_key, count(*) as rejected_rows, max(batch_no) as last_rejected_batch
    from $quarantine_rows
    where business_key != ''
    group by all
)
left join $valid_versions using (entity, business_key)
group by entity, business_key, rejected_rows, last_rejected_batch
