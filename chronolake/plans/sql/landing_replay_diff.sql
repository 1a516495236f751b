with statuses as $ingest_file_drops, records as (
    select batch_id, delivery_no, entity, unnest(records) as record from $delivered_files
), balances as (
    select changed.batch_id, changed.delivery_no, entity, record, sum(if(side.status = 'landed', 1, -1)) as balance
    from statuses changed
    join statuses side on side.batch_id = changed.batch_id
        and (side.status = 'landed' or side.delivery_no = changed.delivery_no)
    join records on records.batch_id = side.batch_id and records.delivery_no = side.delivery_no
    where changed.status = 'changed'
    group by all
)
select
    batch_id, delivery_no, entity, record[1] as business_key,
    sum(greatest(balance, 0))::bigint as missing_rows, sum(greatest(-balance, 0))::bigint as extra_rows
from balances
where balance != 0
group by all
