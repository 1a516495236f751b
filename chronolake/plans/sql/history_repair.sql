select
    sha256(concat_ws('|', epoch_us(valid_from), 0, customer_id)) as customer_version_key,
    customer_id, name, email, city, tier, is_deleted, valid_from, lead(valid_from) over timeline as valid_to,
    sharing > 1 or kept.valid_to is distinct from lead(valid_from) over timeline as repaired
from (
    select *, count(*) over (partition by customer_id, valid_from) as sharing
    from stored_history
    where customer_id is not null
    qualify row_number() over (
        partition by customer_id, valid_from
        order by customer_version_key desc, name desc, email desc, city desc, tier desc, is_deleted desc
    ) = 1
) kept
window timeline as (partition by customer_id order by valid_from)
