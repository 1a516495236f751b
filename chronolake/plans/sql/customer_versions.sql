with valid as (select customer_id as business_key, * from $clean_customers)
select * from $upserted_versions
