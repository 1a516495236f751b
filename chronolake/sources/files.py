"""Shared helpers for the file source readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.operators.frames import create_report_frame, union_all

MAX_ROW_BYTES = 2**30


def read_whole_files(
    spark: SparkSession, *paths: str, up_to: int = MAX_ROW_BYTES
) -> DataFrame:
    """Read files matching the given paths or globs on the executors, as rows of ``path`` and ``content``.

    Files larger than ``up_to`` bytes are not read and have null content. Spark skips zero-byte files, but these are
    failed exports that must be rejected, so they are added back from the file listing.
    """
    files = spark.read.load(list(paths), "binaryFile")
    path = F.regexp_replace("uri", ":///", ":/").alias("path")
    loaded_files = files.withColumn("uri", F.col("_metadata.file_path")).select(
        path, "length", "content"
    )
    listed_files = create_report_frame(
        spark, ({"uri": uri} for uri in files.inputFiles()), "uri string"
    ).select(path)
    return union_all(
        [
            loaded_files.filter(F.col("length") <= up_to).select(
                "path", F.col("content").cast("string")
            ),
            loaded_files.filter(F.col("length") > up_to).select("path"),
            listed_files.join(loaded_files, "path", "left_anti").withColumn(
                "content", F.lit("")
            ),
        ]
    )


def records(scanned: DataFrame) -> DataFrame:
    """Return the parsed records, dropping the placeholder rows for empty or rejected files."""
    return scanned.filter("position is not null").drop("refused")


def get_rejected_files(scanned: DataFrame) -> DataFrame:
    """Return the metadata of files rejected during the scan."""
    return scanned.filter("refused").select(
        scanned.columns[: scanned.columns.index("refused")]
    )
