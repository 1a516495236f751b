"""Extract a consistent, read-only snapshot of a database table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chronolake.contract import Contract
from chronolake.functions.records import cast_to_strings


@dataclass(frozen=True)
class Database:
    """A source table read over JDBC.

    A single query sees a consistent snapshot. For parallel reads, provide ``slices``, partition predicates that match
    each row exactly once, and a ``pin_snapshot`` statement that pins all connections to one snapshot. On PostgreSQL use
    ``BEGIN ISOLATION LEVEL REPEATABLE READ READ ONLY; SET TRANSACTION SNAPSHOT '...'`` with an exported snapshot.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: Sequence[str] = ()
    pin_snapshot: str | None = None

    def __post_init__(self) -> None:
        if len(self.slices) > 1 and not self.pin_snapshot:
            raise ValueError(
                "several slices see one state of the table only with pin_snapshot"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame. Spark issues only ``SELECT`` statements and prunes unused columns."""
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        if self.pin_snapshot:
            options["sessionInitStatement"] = self.pin_snapshot
        return spark.read.jdbc(
            self.url,
            self.table,
            predicates=list(self.slices) or None,
            properties=options,
        )


def as_text_records(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract fields as strings. Timestamps are formatted in UTC; naive timestamps are assumed to be UTC."""
    return cast_to_strings(df.select(contract.field_names), contract.field_names)
