"""Tests for the CSV and JSON file readers. The malformed inputs are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronolake.entities import PRODUCTS
from chronolake.errors import ExtractFailed
from chronolake.sources import archive, exact_json
from chronolake.sources.csv_files import read_large_csv, scan_csv
from chronolake.sources.files import records, get_rejected_files
from chronolake.sources.json_files import read_large_json, scan_json_arrays
from tests.support import make_df, rows

FIELDS = PRODUCTS.field_names
HEADER = ",".join(FIELDS)
SPECIAL_CHAR_TEXT = st.text(',"\\\n\r\t a[]{}:é🌿', max_size=5)
JSON_VALUES = st.recursive(
    st.booleans() | st.integers(),
    lambda children: st.dictionaries(SPECIAL_CHAR_TEXT, children | SPECIAL_CHAR_TEXT),
)
TABLES = st.lists(st.tuples(*[SPECIAL_CHAR_TEXT] * len(FIELDS)), max_size=6)


def scan_contents(spark, scan, *contents):
    return scan(
        make_df(spark, enumerate(contents), "file int, content string"), PRODUCTS
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(TABLES, min_size=8, max_size=12))
def test_csv_round_trip(spark, tables):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([FIELDS, *table])
        return buffer.getvalue()

    expected = [
        (file_id, position, *(value or None for value in row))
        for file_id, table in enumerate(tables)
        for position, row in enumerate(table)
    ]
    assert (
        rows(records(scan_contents(spark, scan_csv, *map(to_csv, tables)))) == expected
    )


def test_csv_columns_are_resolved_from_each_file_header(spark):
    reordered_csv = '\N{BYTE ORDER MARK}"category",x,updated_at,product_id,product_name\r\nToys,,t,P2,"a ""b"""'
    assert rows(
        records(
            scan_contents(
                spark,
                scan_csv,
                f'{HEADER}\nP1\n\n\r\n""\n P1 ,a\rb,c,d,surplus\n',
                reordered_csv,
            )
        )
    ) == [
        (0, 0, "P1", None, None, None),
        (0, 1, None, None, None, None),
        (0, 2, " P1 ", "a\rb", "c", "d"),
        (1, 0, "P2", 'a "b"', "Toys", "t"),
    ]


def test_csv_files_with_invalid_header_are_rejected(spark):
    invalid_contents = [
        "",
        f"\n{HEADER}\nP1",
        f"{HEADER},x,x\nP1",
        f"{HEADER.upper()}\nP1",
        HEADER.replace(",", ";"),
    ]
    result = scan_contents(spark, scan_csv, *invalid_contents, HEADER)
    assert rows(get_rejected_files(result)) == list(zip(range(len(invalid_contents))))
    assert records(result).isEmpty()


def test_long_csv_value_is_not_truncated(spark):
    value = 'a ""long"",\n' * 100_000
    records_df = records(
        scan_contents(spark, scan_csv, f'{HEADER}\nP1,"{value}",Toys,t')
    )
    assert rows(records_df, "product_name", "category") == [
        (value.replace('""', '"'), "Toys")
    ]


def test_large_csv_is_split_across_partitions_and_validated(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    csv_path = tmp_path / "export.csv"
    lines = "".join(f't,"",x,"a ""{i}""",P{i:03}\r\n' for i in range(300))
    csv_path.write_text(
        f"\N{BYTE ORDER MARK}updated_at,category,extra,product_name,product_id\r\n{lines}"
    )
    records_df = read_large_csv(spark, str(csv_path), PRODUCTS)
    assert rows(records_df) == [(f"P{i:03}", f'a "{i}"', None, "t") for i in range(300)]
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 4

    for invalid_content in ("", f"{HEADER},category\n", "product_id\nP1\n"):
        csv_path.write_text(invalid_content)
        with pytest.raises(ExtractFailed):
            read_large_csv(spark, str(csv_path), PRODUCTS)


def test_json_values_preserve_source_text(spark):
    numeric_json = '[{"product_id": 1.50, "product_name": -0, "category": 1E+2, "updated_at": null, "x": {"category": 1}}]'
    mixed_json = (
        '\n[ {"product_id": "first", "product_id": "last", "product_name": {"a" : [1.0, "]"]}, "category": true,'
        ' "updated_at": "\\ud83c\\udf3f \\ud83c"} ]'
    )
    assert rows(
        records(scan_contents(spark, scan_json_arrays, numeric_json, mixed_json))
    ) == [
        (0, 0, "1.50", "-0", "1E+2", None),
        (1, 0, "last", '{"a" : [1.0, "]"]}', "true", "🌿 ?"),
    ]


def test_json_file_is_rejected_unless_single_array_of_complete_records(spark):
    record = json.dumps(dict.fromkeys(FIELDS))
    invalid_contents = [
        "",
        record,
        f"[{record}",
        f"[{record},]",
        f"[{record}] x",
        f"[{record}, null]",
        f"[{record}, {{}}]",
    ]
    invalid_contents += [
        f"[{record}]".replace("null", "NaN"),
        f"[{record}]".replace('"', "'"),
        "[" * 200_000,
    ]
    result = scan_contents(spark, scan_json_arrays, *invalid_contents, " [ ] ")
    assert rows(get_rejected_files(result)) == list(zip(range(len(invalid_contents))))
    assert records(result).isEmpty()


def test_partitioned_read_of_large_json_matches_whole_file_read(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    edge_cases = ['},{"', "\\", "é🌿}}", {"a": [{}, {"}": 1.5}]}, None, '\\"{']
    values = [(i, edge_cases[i % 6], edge_cases[i % 5], 1.5) for i in range(80)]
    values.insert(40, ("long", "}, {" * 700, [{}] * 300, True))
    content = json.dumps(
        [dict(zip(FIELDS, row)) for row in values], indent=1, ensure_ascii=False
    ).replace(".5", ".50")
    (json_path := tmp_path / "array[1].json").write_text(content)
    expected = rows(records(scan_contents(spark, scan_json_arrays, content)), *FIELDS)
    assert (
        rows(read_large_json(spark, str(json_path), PRODUCTS)) == expected
        and len(expected) == 81
    )

    json_path.write_text(" [ ]\n")
    assert read_large_json(spark, str(json_path), PRODUCTS).isEmpty()
    for invalid_template in ("[@", "[@,]", "[@]}", "[@ @]", "[@, {}]"):
        json_path.write_text(
            invalid_template.replace("@", json.dumps(dict.fromkeys(FIELDS)))
        )
        with pytest.raises(ExtractFailed):
            read_large_json(spark, str(json_path), PRODUCTS)


@settings(database=None)
@given(st.lists(JSON_VALUES))
def test_json_values_other_than_strings_and_null_are_returned_verbatim(values):
    serialized = [json.dumps(value, indent=1) for value in values]
    document = "[" + " , ".join(f'{{"value" : {text} }}' for text in serialized) + "]"
    assert exact_json.read_array(exact_json.new_decoder(), document, ["value"])[
        "records"
    ] == list(zip(serialized))


def test_flat_archive_lines_are_parsed_in_jvm_and_match_exact_decoder(
    spark, monkeypatch
):
    flat_lines = [
        '{"product_id": "P1", "category": null, "extra": "x"}',
        r'{ "product_id":"a\"\\\/\b\f\n\r\té\u0000" , "category":"🌿" }' + "\r",
        r'{"product_id": "first", "product_id": "last", "Category": "other case"}',
        '{"product_id": "first", "product_id": null, "category": ""}',
    ]
    edge_case_lines = [
        '{"product_id": 1.50}',
        '{"product_id": "x"} y',
        r'{"product_id": "\ud83c"}',
        '{"product_id": "\t"}',
        "{}",
    ]

    def parse_lines(lines):
        objects_df = make_df(
            spark,
            [("bronze/b/products.jsonl", "\n".join(lines))],
            "object_key string, content string",
        )
        return rows(
            archive.read_records(
                objects_df, PRODUCTS, make_df(spark, [("b",)], "batch_id string")
            )
        )

    mixed_rows = parse_lines(flat_lines + edge_case_lines)
    jvm_rows = parse_lines(flat_lines)
    with monkeypatch.context() as patched:
        patched.setattr(exact_json, "read_record", lambda *_: 1 / 0)
        assert parse_lines(flat_lines) == jvm_rows
    monkeypatch.setattr(archive, "_FLAT_OBJECT", "(?!)")
    assert parse_lines(flat_lines + edge_case_lines) == mixed_rows
