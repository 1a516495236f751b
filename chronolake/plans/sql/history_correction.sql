select
    customer_id, name, email, city, tier, is_deleted, updated_at as valid_from,
    lead(updated_at) over (partition by customer_id order by updated_at) as valid_to, correction_id
from (
    select * from (from $customer_versions union all by name from customer_corrections)
    qualify row_number() over (partition by customer_id, updated_at order by correction_id desc nulls last) = 1
)
