"""Parse CSV files with headers from rows that hold each whole file in ``content``.

Spark's CSV reader applies one header to all files, renames duplicate columns and reads missing columns as null. This
module validates and maps each file against its own header, using only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.errors import ExtractFailed
from chronolake.functions.records import evaluate_once

_BOM_PATTERN = r"(?:\A\x{FEFF})?+"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"{_BOM_PATTERN}({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def scan_csv(files: DataFrame, contract: Contract) -> DataFrame:
    """Return each record's ``position`` and fields, along with its file's metadata columns. Empty values become null.

    A file with no records yields one row with a null position. A file is marked ``refused`` if it has no header, has
    duplicate column names or is missing a contract field.
    """
    metadata_cols = files.drop("content").columns
    header = F.col("header")
    is_valid_header = (F.size(F.array_distinct(header)) == F.size(header)) & (
        F.size(_missing_fields(contract)) == 0
    )
    lines = F.array_remove(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1), ""
    )
    index_cols = {name: f"_place_of_{name}" for name in contract.field_names}
    return (
        _with_header(files)
        .withColumns(
            {
                "refused": ~F.coalesce(is_valid_header, F.lit(False)),
                "lines": F.when(is_valid_header, lines),
            }
        )
        .withColumns(
            {
                index_col: F.array_position(header, name).cast("int") - 1
                for name, index_col in index_cols.items()
            }
        )
        .select(
            "*",
            F.posexplode_outer(F.slice("lines", 2, F.array_size("lines"))).alias(
                "position", "line"
            ),
        )
        .withColumn("values", _split_fields(F.col("line")))
        .select(
            *metadata_cols,
            "refused",
            "position",
            *(
                F.nullif(_unquote(F.get("values", index_col)), F.lit("")).alias(name)
                for name, index_col in index_cols.items()
            ),
        )
    )


def csv_structure(files: DataFrame, contract: Contract) -> DataFrame:
    """Report whether each file's header is ``unreadable``, and list its duplicate, missing and extra columns."""
    header = F.col("header")
    duplicate_names = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    return _with_header(files).select(
        *files.drop("content").columns,
        header.isNull().alias("unreadable"),
        F.array_distinct(duplicate_names).alias("duplicate_header"),
        _missing_fields(contract).alias("missing_field"),
        F.array_except(header, F.lit(contract.field_names)).alias("extra_field"),
    )


def read_large_csv(
    spark: SparkSession,
    path: str,
    contract: Contract,
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a file too large for one row with Spark's CSV reader, validating its header as ``scan_csv`` does.

    The file is split across tasks unless its quoted values contain ``line_breaks``, in which case a single task
    streams it. By default, line breaks are detected by scanning for a line with an unclosed quote.
    """
    if line_breaks is None:
        line_breaks = (
            not spark.read.text(path)
            .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
            .isEmpty()
        )
    reader = spark.read.options(escape='"', multiLine=line_breaks, inferSchema=False)
    header = list(reader.csv(path).first() or ())
    if len(set(header)) < len(header) or not set(contract.field_names) <= set(header):
        raise ExtractFailed(f"{path} has the header {header}")
    columns = [f"column_{index}" for index in range(len(header))]
    df = reader.csv(
        path, ", ".join(f"{column} string" for column in columns), header=True
    )
    return df.select(
        *(
            F.col(columns[header.index(name)]).alias(name)
            for name in contract.field_names
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    first_line = F.col("first_line")
    return files.select(
        "*", evaluate_once(first_line=F.regexp_extract("content", _RECORD_PATTERN, 1))
    ).withColumn(
        "header",
        F.when(first_line != "", F.transform(_split_fields(first_line), _unquote)),
    )


def _missing_fields(contract: Contract) -> Column:
    return F.array_except(F.lit(contract.field_names), "header")


def _split_fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote(value: Column) -> Column:
    inner_text = F.substring(value, 2, F.length(value) - 2)
    return F.when(
        value.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(value)
