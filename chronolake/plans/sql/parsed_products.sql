-- Every raw product row; a field that breaks its rule is null.
select
    batch_no,
    nullif(trim(raw.product_id, ' '), '') as product_id,
    nullif(trim(raw.product_name, ' '), '') as product_name,
    nullif(trim(raw.category, ' '), '') as category,
    list_transform([trim(raw.updated_at, ' ')], lambda text: $parsed_time)[1] as updated_at,
    struct_pack(raw.category, raw.product_id, raw.product_name, raw.updated_at) as untouched
from raw_products raw
