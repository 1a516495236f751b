with objects as $archive_objects, batches as (
    select batch_id, max(content) filter (file = 'manifest.json') as text, try_cast(text as json) as manifest
    from objects
    group by batch_id
), claims as (
    select *, manifest -> 'entities' -> entity as claim
    from (select *, unnest(['customers', 'orders', 'products']) as entity from batches)
), findings as (
    select claims.batch_id, entity, case
        when text is null then 1
        when json_type(manifest -> 'entities') is distinct from 'OBJECT' then 2
        when (manifest ->> 'batch_id') is distinct from claims.batch_id then 3
        when list_sort(json_keys(manifest -> 'entities')) != ['customers', 'orders', 'products'] then 4
        when (claim ->> 'key') is distinct from concat('bronze/', claims.batch_id, '/', entity, '.jsonl') then 5
        when content is null then 6
        when (claim ->> 'sha256') is distinct from sha256(content) then 7
        when (claim -> 'rows')::varchar is distinct from len(lines)::varchar then 8
        else 9
    end as reached
    from claims left join objects on objects.batch_id = claims.batch_id and file = entity || '.jsonl'
)
select
    batch_id,
    [
        'uncommitted', 'bad_manifest', 'wrong_batch', 'wrong_entities', 'wrong_path', 'missing_object', 'checksum',
        'row_count', 'ok'
    ][min(reached)] as status,
    case when min(reached) between 5 and 8 then first(entity order by reached, entity) end as entity
from findings
group by batch_id
