select customer_id, count(*) filter (valid_to is null) as current_versions, count(*) as versions
from stored_history
group by all
having current_versions != 1
