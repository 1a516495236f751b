select
    entity, batch_no, input_rows, input_rows - count(business_key) as rejected,
    count(distinct business_key) as accepted_unique, count(business_key) - accepted_unique as superseded
from (select entity, batch_no, count(*) as input_rows from $raw_keys group by all)
left join $valid_versions using (entity, batch_no)
group by entity, batch_no, input_rows
