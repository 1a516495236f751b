-- Every raw customer row; a field that breaks its rule is null.
select
    batch_no,
    nullif(trim(raw.customer_id, ' '), '') as customer_id,
    trim(raw.name, ' ') as name,
    case when regexp_full_match(trim(raw.email, ' '), '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')
        then lower(trim(raw.email, ' ')) end as email,
    array_to_string(
        list_transform(string_split(lower(trim(raw.city, ' ')), ' '), lambda word: upper(word[1]) || word[2:]), ' '
    ) as city,
    case when upper(trim(raw.tier, ' ')) in ('BASIC', 'GOLD', 'PLATINUM') then upper(trim(raw.tier, ' ')) end as tier,
    case
        when lower(trim(raw.is_deleted, ' ')) in ('true', '1') then true
        when lower(trim(raw.is_deleted, ' ')) in ('false', '0') then false
    end as is_deleted,
    list_transform([trim(raw.updated_at, ' ')], lambda text: $parsed_time)[1] as updated_at,
    struct_pack(raw.city, raw.customer_id, raw.email, raw.is_deleted, raw.name, raw.tier, raw.updated_at) as untouched
from raw_customers raw
