select entity, batch_no, field, count(*) as rejected, count(*) filter (not contains(failed_fields, ',')) as only_fault
from (select *, unnest(string_split(failed_fields, ',')) as field from $quarantine_rows)
group by all
