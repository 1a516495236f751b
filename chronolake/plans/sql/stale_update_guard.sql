with winners as $latest_version
select
    incoming.entity, incoming.batch_no, incoming.business_key, incoming.updated_at,
    earlier.updated_at as stored_updated_at,
    case
        when earlier.updated_at is null then 'new'
        when incoming.updated_at > earlier.updated_at then 'newer'
        when incoming.updated_at < earlier.updated_at then 'stale'
        when incoming.fingerprint = earlier.fingerprint then 'replay'
        else 'conflict'
    end as verdict
from winners incoming
left join winners earlier on earlier.entity = incoming.entity
    and earlier.business_key = incoming.business_key and earlier.batch_no < incoming.batch_no
qualify row_number() over (
    partition by incoming.entity, incoming.batch_no, incoming.business_key
    order by earlier.updated_at desc, earlier.batch_no
) = 1
