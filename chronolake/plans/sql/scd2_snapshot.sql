select
    sha256(concat_ws('|', epoch_us(valid_from), 0, customer_id)) as customer_version_key,
    customer_id, name, email, city, tier, is_deleted, valid_from, valid_to, valid_to is null as is_current
from $customer_versions
