select
    batch_id,
    max(len(lines)) filter (file = 'customers.jsonl') as customer_rows,
    max(len(lines)) filter (file = 'orders.jsonl') as order_rows,
    max(len(lines)) filter (file = 'products.jsonl') as product_rows
from $archive_objects join $manifest_verify using (batch_id)
where status = 'ok'
group by all
