with files as (
    select *, 'customers' as entity from crm_exports
), pieces as (
    select batch_no, refused as failed, len(records) as customers, 0 as orders from $csv_records
    union all select batch_no, not complete, 0, 1 from $fetched_orders
    union all select distinct batch_no, false, 0, 0 from api_responses
)
select
    batch_no, if(bool_or(failed), 'failed', 'committed') as status,
    if(bool_or(failed), null, sum(customers))::bigint as customer_rows,
    if(bool_or(failed), null, sum(orders))::bigint as order_rows,
    if(bool_or(failed), null, (select count(*) from catalog_products)) as product_rows
from pieces
group by batch_no
