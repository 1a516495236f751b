"""Persisted SCD Type 2 history. It is built from snapshots, cannot be recomputed from Silver, and is never reset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.errors import LakeError
from chronolake.folders import Folder
from chronolake.lake.dataset import Dataset
from chronolake.lake.suppressions import SuppressionList
from chronolake.marts.quality import build_timeline_suite
from chronolake.operators.frames import empty_frame, union_all
from chronolake.operators.history import (
    apply_snapshot,
    apply_snapshot_fast,
    apply_corrections,
    rebuild_intervals,
    find_snapshot_changes,
)
from chronolake.operators.intervals import LONG_HISTORY_VERSIONS
from chronolake.operators.skew import find_hot_keys
from chronolake.parallel import run_concurrently

_VERSIONS = "versions"
_EXCLUDED = "set_aside"
_OPEN = "open"


class HistoryTable:
    """An entity's SCD2 versions, each tagged with its ``opened_by`` and ``closed_by`` batch numbers.

    Open and closed versions are stored in separate partitions. A snapshot overwrites the open partition and only
    appends closed versions.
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
        self._schema = (
            f"version_key string, {contract.schema([contract.key, *contract.attributes])}, "
            "valid_from timestamp, valid_to timestamp, opened_by bigint, closed_by bigint"
        )

    @property
    def version(self) -> int:
        """The table version, equal to the number of commits up to this state."""
        return self._dataset.version

    @property
    def files(self) -> list[str]:
        """The paths of the table's data directories."""
        return self._dataset.files(_VERSIONS)

    @property
    def is_short(self) -> bool:
        """Whether the history was built only from snapshots, and from few enough that no key can have many versions."""
        return (
            not self._dataset.notes.get("edited")
            and self.version <= LONG_HISTORY_VERSIONS
        )

    def read(self) -> DataFrame:
        """Read all versions."""
        return self._dataset.read(_VERSIONS, self._schema)

    def set_aside(self) -> DataFrame:
        """Read the rows dropped by ``repair``."""
        return self._dataset.read(_EXCLUDED)

    def snapshot(
        self,
        current_df: DataFrame,
        silver_version: int | None = None,
        num_buckets: int = 0,
    ) -> None:
        """Apply a snapshot of the current state, which must have unique keys. Reapplying it writes nothing.

        Pass the ``silver_version`` of ``current_df`` to skip the change detection scan. Pass its bucket count as
        ``num_buckets`` to bucket the open versions to match, so the next snapshot avoids a shuffle.
        """
        key = self.contract.key
        notes = self._dataset.notes
        open_versions = self._dataset.read(_VERSIONS, self._schema, parts=[_OPEN])
        if silver_version is None:
            if find_snapshot_changes(
                open_versions, current_df, self.contract
            ).isEmpty():
                return
        elif silver_version <= notes.get("silver_version", -1):
            return
        if notes.get("edited"):
            # After an edit, a key may have many open versions, or a closed one with the new version's valid_from.
            self._write(
                apply_snapshot(
                    self.read(),
                    current_df,
                    self.contract,
                    find_hot_keys(open_versions, key)[key],
                )
            )
        else:
            self._write(
                apply_snapshot_fast(open_versions, current_df, self.contract),
                num_buckets,
            )
        self._dataset.commit(
            **({} if silver_version is None else {"silver_version": silver_version})
        )

    def adopt(self, versions: DataFrame) -> HistoryTable:
        """Initialise the table by importing an external history as is."""
        if self.version:
            raise LakeError(f"{self._dataset.folder.path} already holds a history")
        self._rewrite(versions)
        self._dataset.commit(edited=True)
        return self

    def correct(self, corrections: DataFrame) -> HistoryTable:
        """Apply backdated corrections and validate the result before committing. The previous state is retained."""
        self._rewrite(apply_corrections(self.read(), corrections, self.contract))
        return self._commit_if_sound()

    def repair(self) -> HistoryTable:
        """Rebuild broken validity intervals, retaining the previous state and saving dropped rows separately."""
        rebuilt_df, dropped_df = rebuild_intervals(self.read(), self.contract)
        save_dropped_rows = partial(self._dataset.append, _EXCLUDED, dropped_df)
        run_concurrently(
            rebuilt_df.sparkSession,
            partial(self._rewrite, rebuilt_df),
            save_dropped_rows,
        )
        return self._commit_if_sound()

    def _commit_if_sound(self) -> HistoryTable:
        build_timeline_suite(
            self.read(), self.contract.key, "version_key"
        ).run().require()
        self._dataset.commit(edited=True, silver_version=-1)
        return self

    def _rewrite(self, versions: DataFrame) -> None:
        self._dataset.drop(_VERSIONS)
        self._write(
            union_all([empty_frame(versions.sparkSession, self._schema), versions])
        )

    def _write(self, versions: DataFrame, num_buckets: int = 0) -> None:
        partition_col = F.when(F.isnull("valid_to"), _OPEN).otherwise(
            f"closed-{self.version + 1}"
        )
        redacted_df = self._erased.screen(versions)
        # Redaction breaks the bucket partitioning, so a bucketed write would produce one file per task per bucket.
        bucketing = (
            (self.contract.key, num_buckets)
            if num_buckets and redacted_df is versions
            else None
        )
        self._dataset.replace_parts(
            _VERSIONS, redacted_df, partition_col, emptied=[_OPEN], bucketing=bucketing
        )
