with versions as $scd2_snapshot,
requested as (select trim(customer_id, ' ') as customer_id from erasure_requests where trim(customer_id, ' ') != ''),
addresses as (select email from versions where customer_id in (from requested)),
totals as (select customer_version_key, count(*) as orders, sum(order_amount) as amount from $fact_orders group by all),
held as (
    select 'silver' as store, customer_id, updated_at as version_at, name, email, city, tier,
        null as order_count, null as revenue
    from $silver_customers
    union all
    select 'history', customer_id, valid_from, name, email, city, tier, coalesce(orders, 0), coalesce(amount, 0)
    from versions left join totals using (customer_version_key)
    union all
    select 'quarantine', business_key, null, raw_record ->> 'name', raw_record ->> 'email', raw_record ->> 'city',
        raw_record ->> 'tier', null, null
    from $quarantine_rows
    where entity = 'customers'
),
judged as (
    select *,
        if(customer_id != '', customer_id in (from requested), lower(trim(email, ' ')) in (from addresses)) as erased
    from held
)
select store, customer_id, version_at, if(erased, null, name) as name, if(erased, null, email) as email, city, tier,
    order_count, revenue::decimal(30, 2) as revenue
from judged
