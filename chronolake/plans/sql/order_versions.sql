with valid as (select order_id as business_key, * from $clean_orders)
select * exclude (valid_from, valid_to) from $upserted_versions
