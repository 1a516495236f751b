select
    batch_no, start_url, coalesce(max(failure), 'ok') as outcome,
    count(elements)::int as pages, coalesce(sum(len(elements)), 0)::bigint as records
from $page_walks
group by all
