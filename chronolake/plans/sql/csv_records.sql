-- Whether each of the `files` is refused, and its records as lists of the contract's fields.
select
    * exclude (header, lines),
    not coalesce(list_unique(header) = len(header) and list_has_all(header, $contract_fields), false) as refused,
    list_transform(
        lines, lambda line: list_transform($contract_fields,
            lambda field: nullif(line[list_position(header, field)], ''))
    ) as records
from $csv_tables
