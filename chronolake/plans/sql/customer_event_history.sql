select * exclude (updated_at), updated_at as valid_from, lead(updated_at)
    over (partition by customer_id order by updated_at) as valid_to
from (
    select * from (select distinct * exclude (batch_no) from $clean_customers)
    qualify count(*) over (partition by customer_id, updated_at) = 1
)
