with unmatched as materialized (
    select missing.*, order_amount from $check_missing_dimension missing join $silver_orders using (order_id)
)
select
    'customers' as entity, customer_id as business_key, min(ordered_at) as valid_from, min(first_from) as valid_to,
    count(*) as order_count, sum(order_amount)::decimal(30, 2) as revenue
from unmatched
left join (select customer_id, min(valid_from) as first_from from $scd2_snapshot group by all) using (customer_id)
where customer_cause in ('unknown_customer', 'before_first_version')
group by customer_id
union all
select 'products', product_id, null, null, count(*), sum(order_amount)::decimal(30, 2)
from unmatched
where product_missing
group by product_id
