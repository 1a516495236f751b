select entity, business_key, updated_at, batch_no
from $latest_version join $batch_preflight using (batch_no)
where status = 'applied'
qualify row_number() over (partition by entity, business_key order by updated_at desc, batch_no) = 1
