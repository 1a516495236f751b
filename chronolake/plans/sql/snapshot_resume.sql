with silver as $silver_customers, carried as (
    select stored.*, silver.updated_at, coalesce(valid_to is null and valid_from < silver.updated_at, false) as closes
    from stored_history stored left join silver using (customer_id)
)
select * exclude (updated_at, closes) replace (if(closes, updated_at, valid_to) as valid_to),
    if(closes, 'closed', 'kept') as action
from carried
union all
select
    sha256(concat_ws('|', epoch_us(updated_at), if(last_from >= updated_at, versions, 0), customer_id)),
    customer_id, name, email, city, tier, is_deleted, updated_at, null, 'added'
from silver
left join (select customer_id, max(valid_from) as last_from, count(*) as versions from stored_history group by all)
    using (customer_id)
anti join (select customer_id from carried where valid_to is null and not closes) using (customer_id)
