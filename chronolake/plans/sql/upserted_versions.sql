-- The rows of `valid` that upserting batch after batch writes, each with the batch and the time that replace it.
with newest as (
    select distinct * from valid
    qualify updated_at = max(updated_at) over (partition by business_key, batch_no)
), winners as (
    select * from newest qualify count(*) over (partition by business_key, batch_no) = 1
)
select
    * exclude (business_key), updated_at as valid_from,
    lead(updated_at) over timeline as valid_to, lead(batch_no) over timeline as replaced_in
from winners
where not exists (
    from winners earlier
    where earlier.business_key = winners.business_key
        and earlier.batch_no < winners.batch_no and earlier.updated_at >= winners.updated_at
)
window timeline as (partition by business_key order by batch_no)
