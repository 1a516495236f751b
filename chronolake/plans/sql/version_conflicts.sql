select entity, batch_no, business_key, updated_at, count(distinct content) as variants, count(*) as row_count
from $valid_versions
group by all
having variants > 1
