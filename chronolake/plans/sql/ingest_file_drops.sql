with deliveries as (
    select
        batch_id, delivery_no,
        case
            when not regexp_full_match(batch_id, '[A-Za-z0-9_-]+') then 'unsafe_id'
            when list_sort(list(distinct entity)) != ['customers', 'orders', 'products'] then 'wrong_entities'
            when bool_or(refused) then 'bad_file'
        end as fault,
        list_sort(flatten(list(list_transform(records, lambda record: entity || to_json(record))))) as contents
    from $delivered_files
    group by batch_id, delivery_no
)
select
    batch_id, delivery_no,
    case
        when fault is not null then fault
        when delivery_no = first(delivery_no) over alike then 'landed'
        when contents = first(contents) over alike then 'replayed'
        else 'changed'
    end as status,
    case when fault is null then len(contents) end as record_count
from deliveries
window alike as (partition by batch_id, fault order by delivery_no)
