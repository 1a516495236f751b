with seen as (
    select entity, business_key, max(batch_no) as last_seen_batch
    from $raw_keys
    group by entity, business_key
    qualify last_seen_batch < max(last_seen_batch) over (partition by entity)
), live as (
    select 'customers' as entity, customer_id as business_key, updated_at from $silver_customers where not is_deleted
    union all
    select 'products', product_id, updated_at from $silver_products
)
select * from seen join live using (entity, business_key)
