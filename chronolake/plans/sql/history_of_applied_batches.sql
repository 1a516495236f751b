-- The customer versions that the batches in `applied` leave.
with kept as (from raw_customers semi join applied using (batch_no))
select customer_id, valid_from, valid_to, city, tier, is_deleted, batch_no
from (with raw_customers as (from kept) select * from $customer_versions)
