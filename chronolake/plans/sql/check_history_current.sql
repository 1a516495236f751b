with newest_open as (
    select * from stored_history
    where valid_to is null and customer_id is not null
    qualify row_number() over (
        partition by customer_id order by valid_from desc, name desc, email desc, city desc, tier desc, is_deleted desc
    ) = 1
)
select customer_id, updated_at, valid_from, case
    when valid_from is null then 'no_open_version'
    when updated_at is null then 'not_in_silver'
    when valid_from < updated_at then 'history_behind'
    when valid_from > updated_at then 'history_ahead'
    when (s.name, s.email, s.city, s.tier, s.is_deleted) is distinct
        from (v.name, v.email, v.city, v.tier, v.is_deleted)
        then 'attributes_differ'
end as problem
from $silver_customers s full join newest_open v using (customer_id)
where problem is not null
