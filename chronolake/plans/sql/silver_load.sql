with statuses as materialized $batch_preflight, written as (
    select entity, batch_no, updated_at,
        lag(updated_at) over (partition by entity, business_key order by batch_no) as stored_at
    from $latest_version join statuses using (batch_no)
    where status = 'applied'
), counts as (
    select entity, batch_no, count(*) as input_rows from $raw_keys group by all
    union all by name
    select entity, batch_no, count(*) as valid_rows, count(distinct business_key) as keys
        from $valid_versions group by all
    union all by name
    select entity, batch_no, count(*) filter (stored_at is null) as inserts,
        count(*) filter (updated_at > stored_at) as updates
    from written group by all
    union all by name
    select unnest(['customers', 'orders', 'products']) as entity, batch_no,
        0 as input_rows, 0 as valid_rows, 0 as keys, 0 as inserts, 0 as updates
    from statuses
)
select
    batch_no, entity, status, sum(input_rows)::bigint as input_rows,
    (sum(input_rows) - sum(valid_rows))::bigint as rejected, sum(keys)::bigint as accepted_unique,
    sum(inserts)::bigint as inserted, sum(updates)::bigint as updated,
    (sum(sum(inserts)) over (partition by entity order by batch_no))::bigint as silver_rows
from counts join statuses using (batch_no)
group by batch_no, entity, status
