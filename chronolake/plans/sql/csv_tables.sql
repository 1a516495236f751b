-- The `header` and the other non-empty `lines` of each of the `files`, as lists of values.
select * exclude (content, text, cells), case when not regexp_matches(text, '^(\r?\n|$)')
    then cells[1] end as header, cells[2:] as lines
from (
    select *, regexp_replace(content, '^\x{FEFF}', '') as text, list_transform(
        regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
            lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        )
    ) as cells
    from files
)
