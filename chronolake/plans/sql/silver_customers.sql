select customer_id, name, email, city, tier, is_deleted, updated_at, batch_no
from $customer_versions
where replaced_in is null
