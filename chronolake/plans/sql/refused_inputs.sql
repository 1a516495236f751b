with files as (select *, 'customers' as entity from crm_exports)
select 'crm_exports' as source, batch_no, file_id, null::varchar as start_url, 'bad_header' as outcome
from $csv_records where refused
union all
select 'drop_files', null, file_id, null, 'bad_array' from $order_files where refused
union all
select 'api_responses', batch_no, null, start_url, if(outcome = 'ok', 'bad_record', outcome)
from $api_extract_audit semi join (from $fetched_orders where not complete) using (batch_no, start_url)
