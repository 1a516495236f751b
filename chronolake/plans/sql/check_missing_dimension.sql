select
    order_id, customer_id, product_id, ordered_at,
    case
        when customer_version_key is not null then null
        when first_from is null then 'unknown_customer'
        when ordered_at < first_from then 'before_first_version'
        else 'deleted'
    end as customer_cause,
    product_name is null as product_missing
from $fact_orders
left join (select customer_id, min(valid_from) as first_from from $scd2_snapshot group by all) using (customer_id)
where customer_version_key is null or product_name is null
