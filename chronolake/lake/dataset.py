"""Versioned Parquet tables with atomic commits, for Spark deployments without a transactional table format.

Every write goes to a new directory. A commit is one small manifest listing each table's directories, so readers never
see a partial write, an interrupted job leaves the last version intact, and older versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.errors import LakeError
from chronolake.folders import Folder
from chronolake.lake.buckets import (
    choose_bucket_count,
    read_bucketed,
    get_schema_ddl,
    write_bucketed,
)
from chronolake.lake.journal import Journal
from chronolake.operators.frames import empty_frame
from chronolake.scratch import COMPACT_PARQUET_OPTIONS, observe_metrics

# Spark logs a warning whenever it reads a glob, but plans a separate scan for each explicitly listed directory.
_MOST_FOLDERS_NAMED = 16


class Dataset:
    """A set of tables at one version (the latest by default), plus the caller's uncommitted writes.

    A table either consists of named partitions that can be replaced individually, or is bucketed by key for ``upsert``.
    Different tables may be written concurrently.
    """

    def __init__(self, folder: Folder, version: int | None = None) -> None:
        self.folder = folder
        self._versions = Journal(folder / "_versions")
        self._rewrites = Journal(folder / "_rewrites")
        self.version = self._versions.last_number() if version is None else version
        self._load(self.version)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(
        self, table: str, schema: str | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. If ``schema`` is given, a missing table is treated as empty."""
        if table not in self and schema is None:
            raise LakeError(f"{self.folder.path} has no table {table}")
        meta = self._tables.get(table, {"schema": schema, "parts": {}})
        selected_parts = meta["parts"].keys() if parts is None else set(map(str, parts))
        relative_paths = [
            path for part, path in meta["parts"].items() if part in selected_parts
        ]
        paths = [f"{self.folder.path}/{path}" for path in relative_paths]
        spark = self.folder.spark
        if len(paths) == 1 and (
            bucketing := meta.get("bucketing")
            or meta.get("bucketed", {}).get(relative_paths[0])
        ):
            return read_bucketed(
                spark, Folder(spark, *paths).address, meta["schema"], *bucketing
            )
        return (
            spark.read.schema(meta["schema"]).parquet(*paths)
            if paths
            else empty_frame(spark, meta["schema"])
        )

    def files(self, table: str) -> list[str]:
        """Return a table's data directories, or a single glob matching them if there are many."""
        paths = list(self._parts(table).values())
        patterns = (
            paths
            if len(paths) <= _MOST_FOLDERS_NAMED
            else ["{" + ",".join(paths) + "}"]
        )
        return [f"{self.folder.address}/{pattern}" for pattern in patterns]

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return it, read back from storage."""
        self._record(table, rows, {"all": self._write(table, rows.write)})
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows as a new partition and return them, read back from storage."""
        path = self._write(table, rows.write)
        self._record(table, rows, self._parts(table) | {path: path})
        return self.read(table, parts=[path])

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_col: Column,
        emptied: Iterable = (),
        bucketing: tuple | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Partitions in ``emptied`` are dropped if they receive no rows.

        If ``bucketing`` gives a key and bucket count, each written partition is read as bucketed when read on its own,
        until the next write.
        """
        partitioned_df = rows.withColumn("part", partition_col)
        if bucketing:
            path = _new_path(table)
            write_bucketed(
                partitioned_df, (self.folder / path).address, *bucketing, "part"
            )
        else:
            path = self._write(table, partitioned_df.write.partitionBy("part"))
        partition_dirs = [
            name for name in (self.folder / path).names() if name.startswith("part=")
        ]
        written_parts = {
            name.removeprefix("part="): f"{path}/{name}" for name in partition_dirs
        }
        self._record(table, rows, self._parts(table, without=emptied) | written_parts)
        if bucketing:
            self._tables[table]["bucketed"] = dict.fromkeys(
                written_parts.values(), bucketing
            )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        max_inserts: int,
        replaces: str = "true",
        least_buckets: int = 0,
    ) -> int:
        """Upsert ``rows``, which must be unique by key, by rewriting the table.

        ``replaces`` is the SQL update condition over the ``new`` and ``old`` rows. The table is bucketed by key, so at
        most the incoming rows are shuffled, unless ``max_inserts`` additional rows would require more buckets or it has
        fewer than ``least_buckets``. Returns the number of rows inserted or updated.
        """
        meta = self._tables.get(table, {})
        num_buckets = max(
            choose_bucket_count(self.folder.spark, self.row_count(table) + max_inserts),
            least_buckets,
        )
        bucketing = max([key, num_buckets], meta.get("bucketing", [key, 0]))
        existing_df = self.read(table, get_schema_ddl(rows))
        target_df, source_df = (
            df.select(key, F.struct(*rows.drop(key).columns))
            for df in (existing_df, rows)
        )
        if bucketing != meta.get("bucketing") or not meta.get("parts"):
            target_df, source_df = (
                df.repartition(bucketing[1], key) for df in (target_df, source_df)
            )
        merged_df = (
            target_df.toDF(key, "old")
            .join(source_df.toDF(key, "new"), key, "full")
            .withColumn(
                "is_changed", F.expr(f"old is null or (new is not null and {replaces})")
            )
            .selectExpr(key, "is_changed", "if(is_changed, new, old) as kept")
        )
        merged_df, observation = observe_metrics(
            merged_df, rows=F.count("*"), changed=F.count_if("is_changed")
        )
        path = _new_path(table)
        write_bucketed(
            merged_df.select(key, "kept.*").select(rows.columns),
            (self.folder / path).address,
            *bucketing,
        )
        metrics = observation.get
        self._record(table, rows, {"all": path} if metrics["rows"] else {})
        self._tables[table] |= {"bucketing": bucketing, "rows": metrics["rows"]}
        return metrics["changed"]

    def row_count(self, table: str) -> int:
        """Return the row count of a table written by ``upsert``, or 0 for any other table."""
        return self._tables.get(table, {}).get("rows", 0)

    def buckets(self, table: str) -> int:
        """Return the bucket count of a table written by ``upsert``, or 0 for any other table."""
        return self._tables.get(table, {}).get("bucketing", [None, 0])[1]

    def drop(self, table: str) -> None:
        """Drop a table from the next version. Its files are retained for earlier versions."""
        self._tables.pop(table, None)

    def commit(self, **notes: Any) -> Dataset:
        """Commit pending writes and update the ``notes`` metadata. Fails if another writer committed first."""
        self.notes |= notes
        self._versions.write(
            self.version + 1, {"tables": self._tables, "notes": self.notes}
        )
        self.version += 1
        return self

    def restore(self, version: int) -> Dataset:
        """Restore an earlier version as a new commit. No data is copied, and rolled-back versions stay readable."""
        self._load(version)
        return self.commit()

    def rewrite(self, transform: Callable[[DataFrame], DataFrame | None]) -> list[str]:
        """Write transformed copies of the data directories and atomically point all versions at them.

        ``transform`` returns ``None`` to leave a directory unchanged. Returns the directories superseded by this or
        earlier rewrites that still exist. No version reads them any more.
        """
        last_rewrite = self._rewrites.last_number()
        copies = {}
        for version in range(1, self.version + 1):
            snapshot = Dataset(self.folder, version)
            for table in snapshot:
                for part, path in snapshot._parts(table).items():
                    if path not in copies:
                        transformed_df = transform(snapshot.read(table, parts=[part]))
                        copies[path] = (
                            path
                            if transformed_df is None
                            else snapshot._write_alike(table, transformed_df)
                        )
        updates = {src: dst for src, dst in copies.items() if dst != src}
        redirects = {
            src: updates.get(dst, dst)
            for src, dst in self._rewrites.read(last_rewrite).items()
        } | updates
        if updates:
            self._rewrites.write(last_rewrite + 1, redirects)
            self._load(self.version)
        return [
            (self.folder / path).address
            for path in redirects
            if (self.folder / path).exists()
        ]

    def register_views(self) -> None:
        """Register each table as a temporary view in the current session."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)

    def _load(self, version: int) -> None:
        entry = self._versions.read(version)
        self._tables: dict[str, dict] = entry.get("tables", {})
        self.notes: dict[str, Any] = entry.get("notes", {})
        redirects = self._rewrites.read(self._rewrites.last_number())
        for meta in self._tables.values():
            meta["parts"] = {
                part: redirects.get(path, path) for part, path in meta["parts"].items()
            }

    def _write_alike(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new directory, preserving the table's bucketing if it has any."""
        if "bucketing" not in self._tables[table]:
            return self._write(table, rows.write)
        path, (key, num_buckets) = _new_path(table), self._tables[table]["bucketing"]
        write_bucketed(
            rows.repartition(num_buckets, key),
            (self.folder / path).address,
            key,
            num_buckets,
        )
        return path

    def _write(self, table: str, writer) -> str:
        path = _new_path(table)
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(f"{self.folder.path}/{path}")
        return path

    def _parts(self, table: str, without: Iterable = ()) -> dict[str, str]:
        excluded = set(map(str, without))
        parts = self._tables[table]["parts"] if table in self else {}
        return {part: path for part, path in parts.items() if part not in excluded}

    def _record(self, table: str, rows: DataFrame, parts: dict[str, str]) -> None:
        self._tables[table] = {"schema": get_schema_ddl(rows), "parts": parts}


def _new_path(table: str) -> str:
    return f"{table}/{uuid.uuid4().hex}"
