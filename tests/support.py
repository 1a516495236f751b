"""Test data builders and assertion helpers. All people, addresses and orders are synthetic."""

import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chronolake.entities import ENTITIES
from chronolake.operators.frames import create_report_frame
from chronolake.plans.sql import load_sql
from chronolake.sources.feeds import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_customer(customer_id="C1", updated_at="2026-01-01", **changes):
    defaults = {
        "name": "Ona Pell",
        "email": "ona@mail.example",
        "city": "arden",
        "tier": "basic",
        "is_deleted": "false",
    }
    return {"customer_id": customer_id, **defaults, "updated_at": updated_at, **changes}


def order(order_id="O1", ordered_at="2026-01-01 12:00:00", **changes):
    defaults = {
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10.00",
    }
    return {
        "order_id": order_id,
        **defaults,
        "ordered_at": ordered_at,
        "updated_at": ordered_at,
        **changes,
    }


def make_product(product_id="P1", updated_at="2026-01-01", **changes):
    defaults = {"product_name": "Kettle", "category": "Kitchen"}
    return {"product_id": product_id, **defaults, "updated_at": updated_at, **changes}


def make_df(spark, records, schema):
    """Build a DataFrame from dicts, or from tuples in schema column order."""
    names = [column.split()[0] for column in schema.split(", ")]
    return create_report_frame(
        spark,
        [row if isinstance(row, dict) else dict(zip(names, row)) for row in records],
        schema,
    )


def extracts(spark, **records):
    """Build one extract DataFrame per entity for a batch. Omitted entities are empty."""
    return {
        entity.name: make_df(spark, records.get(entity.name, []), entity.text_schema)
        for entity in ENTITIES
    }


def rows(result, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    table = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def write_table(path, name, records):
    schema = pa.schema(
        (column, _to_arrow_type(dtype))
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_feeds(directory, **tables):
    """Write every feed table to the directory as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def run_reference_sql(name, data_dir):
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(load_sql(name)).to_arrow_table()


def assert_matches_sql(result, name, data_dir):
    actual = result.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual = Counter(_to_tuples(actual))
    expected = Counter(_to_tuples(expected))
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def assert_has_documented_columns(result, name):
    documented = dict(
        line.split(": ")
        for line in (Path(__file__).parent / "columns.txt").read_text().splitlines()
    )
    assert (
        ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
        == documented[name]
    )


def _to_arrow_type(dtype):
    if dtype in ARROW_TYPES:
        return ARROW_TYPES[dtype]
    return pa.struct(
        (name, ARROW_TYPES[field_type])
        for name, field_type in re.findall(r"(\w+):(\w+)", dtype)
    )


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))
