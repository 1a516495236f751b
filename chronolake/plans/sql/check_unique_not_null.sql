select 'unique' as test, 'customer_version_key' as column_name, customer_version_key as value, count(*) as row_count
from stored_history where customer_version_key is not null group by customer_version_key having count(*) > 1
union all
select 'not_null', 'customer_version_key', null, count(*) from stored_history
    where customer_version_key is null having count(*) > 0
union all
select 'not_null', 'customer_id', null, count(*) from stored_history where customer_id is null having count(*) > 0
