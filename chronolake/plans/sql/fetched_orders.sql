-- Every fetched element, and one row without a position per failure, each saying whether its extract is `complete`.
with walks as $page_walks
select
    * exclude (entity),
    bool_and(coalesce(list_has_all(json_keys(record), $contract_fields), false))
        over (partition by batch_no, start_url) as complete
from (
    select batch_no, start_url, page_no, (generate_subscripts(elements, 1) - 1)::int as position,
        unnest(elements) as record, 'orders' as entity
    from walks
    union all by name
    select batch_no, start_url from walks where failure is not null
)
