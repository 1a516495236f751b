with files as (select *, 'customers' as entity from crm_exports)
select
    file_id, batch_no, record[1] as customer_id, record[2] as name, record[3] as email, record[4] as city,
    record[5] as tier, record[6] as is_deleted, record[7] as updated_at
from (select file_id, batch_no, unnest(records) as record from $csv_records where not refused)
