select
    customer_version_key, customer_id, valid_from, valid_to,
    lead(valid_from) over (
        partition by customer_id order by valid_from, valid_to nulls last, customer_version_key nulls last
    ) as next_from,
    case
        when valid_to <= valid_from then 'empty_or_inverted'
        when valid_to is null and next_from is not null then 'open_with_successor'
        when valid_to > next_from then 'overlap'
    end as problem
from stored_history
qualify problem is not null
