with batches as materialized (
    select batch_id, status = 'ok' as intact, row_number() over (order by batch_id) as batch_no from $manifest_verify
), records as materialized (
    select batch_no, file, try_cast(unnest(lines) as json) as record
    from $archive_objects join batches using (batch_id)
    where intact
), raw_customers as materialized (
    select batch_no, record ->> 'customer_id' as customer_id, record ->> 'name' as name, record ->> 'email' as email,
        record ->> 'city' as city, record ->> 'tier' as tier, record ->> 'is_deleted' as is_deleted,
        record ->> 'updated_at' as updated_at
    from records where file = 'customers.jsonl'
), raw_orders as materialized (
    select batch_no, unnest($order_fields) from records where file = 'orders.jsonl'
), raw_products as materialized (
    select batch_no, record ->> 'product_id' as product_id, record ->> 'product_name' as product_name,
        record ->> 'category' as category, record ->> 'updated_at' as updated_at
    from records where file = 'products.jsonl'
)
select
    batch_id, entity, if(intact, coalesce(status, 'applied'), 'unverified') as status,
    if(intact, coalesce(input_rows, 0), null) as input_rows, if(intact, coalesce(rejected, 0), null) as rejected,
    if(intact, coalesce(accepted_unique, 0), null) as accepted_unique,
    coalesce(loaded.inserted, 0) as inserted, coalesce(updated, 0) as updated,
    (sum(coalesce(loaded.inserted, 0)) over (partition by entity order by batch_no))::bigint as silver_rows
from (select *, unnest(['customers', 'orders', 'products']) as entity from batches)
left join $silver_load loaded using (batch_no, entity)
