select batch_id, unnest($order_fields)
from (
    select batch_id, try_cast(unnest(lines) as json) as record
    from $archive_objects join $manifest_verify using (batch_id)
    where status = 'ok' and file = 'orders.jsonl'
)
