-- Each address that an extract turns to, with the `failure` that ends it there, if any.
with recursive attempts as (
    select * rename (body as content) from api_responses
    qualify row_number() over (partition by batch_no, start_url, url order by response_id) <= 4
), answers as materialized (
    select batch_no, start_url, url, http_status, $json_document as document
    from attempts
    where http_status not in (429, 500, 502, 503, 504)
    qualify row_number() over (partition by batch_no, start_url, url order by response_id) = 1
), walks as (
    select distinct
        batch_no, start_url, 0 as page_no, []::varchar[] as visited, start_url as next, null::json as document,
        if(starts_with(start_url, 'https://'), null, 'insecure') as failure
    from api_responses
    union all
    select
        walks.batch_no, walks.start_url, page_no + 1, list_append(visited, next), answers.document ->> 'next',
        answers.document,
        case
            when page_no = 100 then 'page_limit'
            when next in visited then 'cycle'
            when regexp_extract(next, '^\w+://[^/?#]*') != regexp_extract(walks.start_url, '^\w+://[^/?#]*')
                then 'cross_origin'
            when http_status is null then 'unavailable'
            when http_status between 300 and 399 then 'redirect'
            when http_status >= 400 then 'http_error'
            when json_type(answers.document, '$.data') is distinct from 'ARRAY'
                or json_type(answers.document, '$.next') not in ('VARCHAR', 'NULL') then 'bad_body'
        end
    from walks
    left join answers on answers.batch_no = walks.batch_no and answers.start_url = walks.start_url and url = next
    where failure is null and next != ''
)
select batch_no, start_url, page_no, failure, case when failure is null
    then json_extract(document, '$.data[*]') end as elements
from walks
