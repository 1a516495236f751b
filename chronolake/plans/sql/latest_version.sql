select entity, batch_no, business_key, updated_at, valid_rows, sha256(min(content)) as fingerprint
from (
    select *, count(*) over (partition by entity, batch_no, business_key) as valid_rows
    from $valid_versions
    qualify updated_at = max(updated_at) over (partition by entity, batch_no, business_key)
)
group by all
having count(distinct content) = 1
