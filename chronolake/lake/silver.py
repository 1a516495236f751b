"""Silver layer: one current-state table per entity, and the quarantine for rejected rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.folders import Folder
from chronolake.lake.dataset import Dataset
from chronolake.lake.suppressions import SuppressionList
from chronolake.operators.cleaning import REJECT_SCHEMA
from chronolake.operators.versions import REFUSING_VERDICTS, compare_with_stored


@dataclass(frozen=True)
class UpsertPlan:
    """The planned changes of an upsert. ``refusals`` counts rows that are stale or conflict at the same timestamp."""

    incoming: DataFrame
    batch_no: int | None
    inserted: int
    updated: int
    refusals: int
    measures: dict[str, int]


class SilverTable:
    """An entity's latest row per key, with the ``batch_no`` that wrote it.

    Every batch that changes a row rewrites the table as a new, restorable version. Versions are bucketed by key, so
    the pre-write check, the upsert and the key test read the stored rows without shuffling them.
    """

    def __init__(
        self,
        folder: Folder,
        contract: Contract,
        suppressions: SuppressionList,
        version: int | None = None,
    ) -> None:
        self.contract = contract
        self._erased = suppressions
        self._dataset = Dataset(folder, version)

    @property
    def files(self) -> list[str]:
        """The paths of the table's data files."""
        return self._dataset.files(self.contract.name)

    @property
    def batch_no(self) -> int | None:
        """The latest batch that changed the table."""
        return self._dataset.notes.get("batch_no")

    @property
    def version(self) -> int:
        """The number of commits that led to this state."""
        return self._dataset.version

    @property
    def row_count(self) -> int:
        """The number of rows in the table, one per key."""
        return self._dataset.notes.get("row_count", 0)

    @property
    def buckets(self) -> int:
        """The number of buckets, which is 0 until the table is written."""
        return self._dataset.buckets(self.contract.name)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._dataset.read(
            self.contract.name, f"{self.contract.schema()}, batch_no bigint"
        )

    def compare(self, incoming: DataFrame, **metrics: Column) -> UpsertPlan:
        """Plan an upsert of materialized rows, one per key, without applying it, and compute extra ``metrics``."""
        verdict = F.col("verdict")
        counts = map(
            F.count_if,
            (verdict == "new", verdict == "newer", verdict.isin(*REFUSING_VERDICTS)),
        )
        compared = compare_with_stored(
            self._erased.screen(incoming), self.read(), self.contract
        )
        stats = compared.agg(F.max("batch_no"), *counts, *metrics.values()).collect()[0]
        return UpsertPlan(
            incoming,
            *stats[:4],
            {name: value or 0 for name, value in zip(metrics, stats[4:])},
        )

    def write(self, plan: UpsertPlan, min_buckets: int = 0) -> None:
        """Stage the plan's inserts and updates. They are not visible to other readers until ``commit``."""
        if self._is_changed_by(plan):
            self._write(plan.incoming, plan.inserted, min_buckets)

    def commit(self, plan: UpsertPlan) -> None:
        """Commit a staged upsert as the current version. A replay creates no new version."""
        if self._is_changed_by(plan):
            self._commit(plan.batch_no)

    def upsert(self, incoming: DataFrame) -> None:
        """Upsert materialized rows, one per key, skipping any not newer than the stored row. Other keys are retained.

        A new batch takes one pass over the table. Any other batch is compared first, so that a replay writes nothing.
        """
        count, batch_no = incoming.agg(F.count("*"), F.max("batch_no")).collect()[0]
        is_new_batch = count and (self.batch_no is None or batch_no > self.batch_no)
        should_write = is_new_batch or self._is_changed_by(self.compare(incoming))
        if should_write and (self._write(incoming, count) or not self.version):
            self._commit(batch_no)

    def restore(self, version: int) -> None:
        """Restore the table to an earlier version."""
        self._dataset.restore(version)

    def undo(self, batch_no: int) -> None:
        """Roll back to the latest version with no data from this batch or later ones, unless it is already current."""
        target = self
        while target.batch_no is not None and target.batch_no >= batch_no:
            target = SilverTable(
                self._dataset.folder, self.contract, self._erased, target.version - 1
            )
        if target is not self:
            self.restore(target.version)

    def _write(
        self, incoming: DataFrame, max_inserts: int, min_buckets: int = 0
    ) -> int:
        redacted = self._erased.screen(
            incoming.select(*self.contract.columns, "batch_no")
        )
        is_newer = "new.updated_at > old.updated_at"
        return self._dataset.upsert(
            self.contract.name,
            redacted,
            self.contract.key,
            max_inserts,
            is_newer,
            min_buckets,
        )

    def _commit(self, batch_no: int | None) -> None:
        latest_batch_no = max({self.batch_no, batch_no} - {None}, default=None)
        self._dataset.commit(
            row_count=self._dataset.row_count(self.contract.name),
            batch_no=latest_batch_no,
        )

    def _is_changed_by(self, plan: UpsertPlan) -> bool:
        return bool(plan.inserted or plan.updated) or not self.version


class Quarantine:
    """Rejected rows, partitioned by batch and entity."""

    def __init__(self, folder: Folder, suppressions: SuppressionList) -> None:
        self._folder = folder
        self._erased = suppressions

    def read(self) -> DataFrame:
        """Read the rejected rows of all batches."""
        return Dataset(self._folder).read("rejects", REJECT_SCHEMA)

    def replace(
        self,
        rejects: DataFrame,
        batch_nos: Iterable[int] = (),
        entities: Iterable[str] = (),
    ) -> None:
        """Overwrite only the (batch, entity) partitions in ``rejects`` or given by ``batch_nos`` and ``entities``."""
        partitions = [
            f"{batch_no}.{entity}" for batch_no, entity in product(batch_nos, entities)
        ]
        dataset = Dataset(self._folder)
        dataset.replace_parts(
            "rejects",
            self._erased.screen(rejects),
            F.concat_ws(".", "batch_no", "entity"),
            partitions,
        )
        dataset.commit()
