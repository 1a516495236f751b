"""Parse files containing one JSON array of records, from rows that hold each whole file in ``content``."""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chronolake.contract import Contract
from chronolake.errors import ExtractFailed
from chronolake.functions.records import evaluate_once
from chronolake.scratch import materialize
from chronolake.sources import exact_json
from chronolake.sources.files import records, get_rejected_files

cloudpickle.register_pickle_by_value(exact_json)

# Decoded Python objects use far more memory than their JSON text, so decode in chunks of about this many bytes.
_TEXT_CHUNK_SIZE = 2**20


def decode_json(
    text_col: str, reader: Callable, names: Sequence[str], schema: str
) -> Column:
    """Apply an ``exact_json`` reader in Arrow batches, keeping only the fields in ``schema``.

    Returns the struct column ``document``, which is null if the text is not JSON with the expected structure.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def parse_or_none(decoder, document: str | None):
        try:
            return reader(decoder, document or "", names)
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf(struct_type)
    def read_json(documents: pa.Array) -> pa.Array:
        decoder = exact_json.new_decoder()
        end_offsets = np.cumsum(
            pc.binary_length(documents).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // _TEXT_CHUNK_SIZE)) + 1
        chunks = (
            documents[start:end].to_pylist()
            for start, end in pairwise([0, *boundaries, len(documents)])
        )
        results = [
            pa.array(
                [parse_or_none(decoder, document) for document in chunk], arrow_type
            )
            for chunk in chunks
        ]
        return pa.concat_arrays(results)

    return evaluate_once(document=read_json(text_col))


def records_schema(contract: Contract) -> str:
    """Return the DDL for a document's ``records`` field."""
    return f"records array<struct<{contract.text_schema}>>"


def scan_json_arrays(files: DataFrame, contract: Contract) -> DataFrame:
    """Return each record's ``position`` and fields, along with its file's metadata columns.

    Values other than strings and null keep their raw JSON text. A file with no records yields one row with a null
    position. A file is marked ``refused`` unless it is one array of objects that each have every field (nulls allowed).
    """
    document = decode_json(
        "content", exact_json.read_array, contract.field_names, records_schema(contract)
    )
    metadata_cols = files.drop("content").columns
    return (
        files.select(*metadata_cols, document)
        .select(
            *metadata_cols,
            F.isnull("document.records").alias("refused"),
            "document.records",
        )
        .select(
            *metadata_cols,
            "refused",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .select(*metadata_cols, "refused", "position", "record.*")
    )


def read_large_json(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Read a JSON array too large for one row in parallel, parsing and validating it as ``scan_json_arrays`` does.

    The file is split at every closing brace, and each element's fragments are reassembled into a single-element array.
    """
    fragments = spark.read.text(re.sub(r"([\\*?\[\]{}])", r"\\\1", path), lineSep="}")
    fragments = fragments.selectExpr(
        "value", "_metadata.file_size", "_metadata.file_block_start as split"
    )
    fragments = _with_element_index(
        materialize(
            fragments.withColumn("place", F.monotonically_increasing_id()), "pieces"
        )
    )
    # The text reader strips a byte order mark and a trailing brace, so they can only be detected from the file size.
    last_index, size_matches = fragments.selectExpr(
        "max(element)", "sum(octet_length(value) + 1) - 1 = max(file_size)"
    ).first()

    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "place", "value")))
    elements = fragments.groupBy("element").agg(
        F.array_join(sorted_fragments["value"], "}").alias("text")
    )
    element_index = F.col("element")
    text = F.col("text")
    leading_comma = r"\A[ \t\r\n]*+,"
    array_prefix = F.when(element_index == 0, text).when(
        element_index == last_index, F.concat(F.lit("["), text)
    )
    array_prefix = array_prefix.when(
        text.rlike(leading_comma), F.regexp_replace(text, leading_comma, "[")
    )
    content = F.concat(
        array_prefix, F.when(element_index == last_index, "").otherwise("}]")
    ).alias("content")
    scanned = materialize(
        scan_json_arrays(elements.select("element", content), contract), "elements"
    )
    if not size_matches or not get_rejected_files(scanned).isEmpty():
        raise ExtractFailed(f"refused_file {path} is not one array of complete records")
    return records(scanned).select(*contract.field_names)


def json_array_structure(files: DataFrame, contract: Contract) -> DataFrame:
    """Flag files that are ``unreadable`` or have a non-object element, and list their missing and extra fields."""
    schema = (
        "not_object boolean, missing_field array<string>, extra_field array<string>"
    )
    metadata_cols = files.drop("content").columns
    documents = files.select(
        *metadata_cols,
        decode_json("content", exact_json.read_array, contract.field_names, schema),
    )
    return documents.select(
        *metadata_cols, F.isnull("document").alias("unreadable"), "document.*"
    )


def _with_element_index(fragments: DataFrame) -> DataFrame:
    """Add each fragment's ``element`` index. An element ends at an unquoted brace that returns the depth to zero."""

    def count_char(text: Column, char: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))

    without_escapes = F.regexp_replace("value", r"(?s)\\.", "")
    fragments = _with_prefix_sum(
        fragments.withColumn("quotes", count_char(without_escapes, '"')),
        "quotes",
        "quotes_before",
    )
    requoted = F.concat(
        F.when(F.col("quotes_before") % 2 == 1, '"').otherwise(""),
        without_escapes,
        F.lit("}"),
    )
    without_strings = F.regexp_replace(requoted, '"[^"]*+"?', "")
    fragments = _with_prefix_sum(
        fragments.withColumn(
            "opens", count_char(without_strings, "{") - count_char(without_strings, "}")
        ),
        "opens",
        "depth",
    )
    is_element_end = F.expr(
        "int(depth + opens = 0 and (quotes_before + quotes) % 2 = 0)"
    )
    return _with_prefix_sum(
        fragments.withColumn("ends", is_element_end), "ends", "element"
    )


def _with_prefix_sum(
    fragments: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add a column's sum over all preceding fragments. The single-partition window sees only one total per split."""

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(input_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(input_col)

    split_totals = fragments.groupBy("split").agg(F.sum(input_col).alias(input_col))
    split_offsets = split_totals.select(
        "split", sum_preceding(Window.orderBy("split")).alias(output_col)
    )
    prefix_sum = F.col(output_col) + sum_preceding(
        Window.partitionBy("split").orderBy("place")
    )
    return materialize(
        fragments.join(F.broadcast(split_offsets), "split").withColumn(
            output_col, prefix_sum
        ),
        "pieces",
    )
