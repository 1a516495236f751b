-- The instant that `text` spells, or null.
case when regexp_full_match(
    text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'
) and not starts_with(text, '0000') then
    case
        when regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') then try_cast(text as timestamptz)
        else timezone('UTC', try_cast(text as timestamp))
    end
end
