with offers as materialized (
    select resubmission_id, entity, batch_no, corrected,
        list_transform($contract_fields, lambda field: to_json(original) ->> field) as quoted
    from resubmissions
), rejects as materialized (
    select entity, batch_no, business_key, (
        select max(resubmission_id) from offers
        where (offers.entity, offers.batch_no) = (reject.entity, reject.batch_no)
            and to_json(offers.quoted) = to_json(reject.fields)
    ) as resubmission_id
    from (
        select *, list_transform($contract_fields, lambda field: raw_record::json ->> field) as fields
        from $quarantine_rows
    ) reject
), silver as materialized (
    select entity, business_key, updated_at, fingerprint from $latest_version
    qualify row_number() over (partition by entity, business_key order by updated_at desc, batch_no) = 1
), counting as materialized (
    select entity, resubmission_id as batch_no, unnest(corrected) from offers semi join rejects using (resubmission_id)
), corrections as materialized (
    with raw_customers as (from counting where entity = 'customers'),
        raw_orders as (from counting where entity = 'orders'),
        raw_products as (from counting where entity = 'products')
    select batch_no as resubmission_id, entity, business_key, updated_at, sha256(content) as fingerprint
    from $valid_versions
), judged as (
    select own.resubmission_id, own.entity, own.business_key, own.updated_at, stored.updated_at as stored_at,
        case
            when bool_or(rival.updated_at > own.updated_at) then 'superseded'
            when bool_or(rival.updated_at = own.updated_at and rival.fingerprint != own.fingerprint) then 'conflict'
            when stored.updated_at = own.updated_at then 'replay'
            when stored.updated_at is null then 'inserted'
            else 'updated'
        end as verdict
    from corrections own
    join (from corrections union all by name from silver) rival using (entity, business_key)
    left join silver stored using (entity, business_key)
    group by 1, 2, 3, 4, 5
), afterwards as (
    select resubmission_id, verdict, greatest(stored_at, max(updated_at) filter (verdict in ('inserted', 'updated'))
        over (partition by entity, business_key)) as kept_at
    from judged
)
select
    entity, batch_no, business_key, resubmission_id,
    if(resubmission_id is null, 'open', coalesce(verdict, 'invalid')) as outcome,
    outcome not in ('open', 'invalid', 'conflict') as settled, if(settled, kept_at, null) as silver_updated_at
from rejects left join afterwards using (resubmission_id)
