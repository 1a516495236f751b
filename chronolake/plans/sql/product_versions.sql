with valid as (select product_id as business_key, * from $clean_products)
select * from $upserted_versions
