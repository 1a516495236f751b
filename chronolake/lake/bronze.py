"""Bronze layer: permanent, immutable raw batches stored as JSON Lines and committed by writing a manifest last.

Each batch is stored in ``bronze/batch_id=ID``, with one ``entity=NAME`` partition per entity. Executors write and
checksum the data; the driver handles only the manifests, which have one small entry per entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.contract import SAFE_BATCH_ID, Contract
from chronolake.errors import (
    BronzeCorruptedError,
    ConcurrentWriteError,
    LandingRejectedError,
)
from chronolake.folders import Folder
from chronolake.functions.records import (
    EMPTY_DIGEST,
    cast_to_strings,
    canonical_json,
    content_digest,
)
from chronolake.operators.frames import empty_frame, union_all
from chronolake.parallel import map_concurrently

MANIFEST = "_manifest.json"

_PartitionKey = tuple[str, str]


@dataclass(frozen=True)
class ManifestEntry:
    """Manifest metadata for one entity. The path is relative to the lake root."""

    path: str
    row_count: int
    digest: str


@dataclass(frozen=True)
class Manifest:
    """The commit marker of a batch."""

    batch_id: str
    entities: dict[str, ManifestEntry]


class Bronze:
    """The landing zone under a lake root.

    New part files are gzipped if ``compressed`` is set. Plain and gzipped files are both readable and produce the
    same manifest.
    """

    def __init__(
        self, root: Folder, contracts: Sequence[Contract], *, compressed: bool = False
    ) -> None:
        self._compression = "gzip" if compressed else None
        self._root = root
        self._spark = root.spark
        self._contracts = {contract.name: contract for contract in contracts}

    def land(self, batch_id: str, extracts: Mapping[str, DataFrame]) -> Manifest:
        """Land one batch, given a DataFrame for every entity, keyed by entity name.

        Landing the same rows again, in any order, is a no-op or completes an interrupted write. Different content
        under the same ID raises ``LandingRejectedError``.
        """
        batch_extracts = {
            entity: df.withColumn("batch_id", F.lit(batch_id))
            for entity, df in extracts.items()
        }
        return self.land_all([batch_id], batch_extracts)[0]

    def land_all(
        self, batch_ids: Sequence[str], extracts: Mapping[str, DataFrame]
    ) -> list[Manifest]:
        """Land several batches in one pass using the ``batch_id`` column. Rows from other batches are ignored."""
        if extracts.keys() != self._contracts.keys():
            raise LandingRejectedError(
                f"a batch consists of {sorted(self._contracts)}, not of {sorted(extracts)}"
            )
        entries = self.write_entities(batch_ids, extracts)
        manifests = [
            Manifest(batch, {entity: entries[batch, entity] for entity in extracts})
            for batch in batch_ids
        ]
        for manifest in manifests:
            (self._root / _batch_path(manifest.batch_id)).create_json(
                MANIFEST, asdict(manifest)
            )
        return manifests

    def write_entities(
        self, batch_ids: Sequence[str], extracts: Mapping[str, DataFrame]
    ) -> dict[_PartitionKey, ManifestEntry]:
        """Verify that existing entity partitions match the incoming data, then write the missing partitions.

        Readers ignore them until ``land_all`` writes the manifest.
        """
        partitions = [(batch, entity) for batch in batch_ids for entity in extracts]
        lines = {entity: self._encode(entity, df) for entity, df in extracts.items()}
        existing = [
            key for key in partitions if (self._root / _entity_path(*key)).exists()
        ]
        missing = sorted(set(partitions) - set(existing))

        stored = self._measure_stored(existing)
        incoming = _compute_manifest_entries(
            union_all(
                _filter_partitions(lines[entity], entity, existing)
                for entity in extracts
            ),
            existing,
        )
        if changed := [key for key in existing if incoming[key] != stored[key]]:
            raise LandingRejectedError(f"already landed with other content: {changed}")

        map_concurrently(
            self._spark,
            {entity for _, entity in missing},
            lambda name: self._write(lines[name], name, missing),
        )
        return stored | self._measure_stored(missing)

    def committed(self) -> list[str]:
        """List the IDs of the batches that have a manifest."""
        bronze = self._root / "bronze"
        batch_dirs = [name for name in bronze.names() if name.startswith("batch_id=")]
        return [
            name.removeprefix("batch_id=")
            for name in batch_dirs
            if (bronze / name / MANIFEST).exists()
        ]

    def manifest(self, batch_id: str) -> Manifest:
        """Read a batch's manifest and validate its batch ID, entities and paths."""
        batch_dir = self._root / _batch_path(batch_id)
        if not (batch_dir / MANIFEST).exists():
            raise BronzeCorruptedError(f"batch {batch_id} is not committed")
        try:
            raw_manifest = batch_dir.read_json(MANIFEST)
            entities = {
                name: ManifestEntry(**entry)
                for name, entry in raw_manifest["entities"].items()
            }
            manifest = Manifest(raw_manifest["batch_id"], entities)
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise BronzeCorruptedError(
                f"the manifest of batch {batch_id} is unreadable"
            ) from error
        paths = {entity: _entity_path(batch_id, entity) for entity in self._contracts}
        if (
            manifest.batch_id != batch_id
            or {name: entry.path for name, entry in manifest.entities.items()} != paths
        ):
            raise BronzeCorruptedError(
                f"the manifest of batch {batch_id} names another batch, other entities or other places"
            )
        return manifest

    def verify(
        self, batch_ids: Sequence[str]
    ) -> dict[str, Manifest | BronzeCorruptedError]:
        """Verify batches against their manifests in one scan. Return each batch's manifest or verification error."""
        results: dict[str, Manifest | BronzeCorruptedError] = {}
        expected = {}
        for batch in batch_ids:
            try:
                results[batch] = self.manifest(batch)
                expected |= {
                    (batch, entity): entry
                    for entity, entry in results[batch].entities.items()
                }
            except BronzeCorruptedError as error:
                results[batch] = error
        actual = self._measure_stored(
            [
                key
                for key, entry in expected.items()
                if (self._root / entry.path).exists()
            ]
        )
        for (batch, entity), entry in expected.items():
            if actual.get((batch, entity)) != entry:
                results[batch] = BronzeCorruptedError(
                    f"{entry.path} is missing or differs in checksum or row count"
                )
        return results

    def read(
        self, contract: Contract, batch_ids: Iterable[str] | None = None
    ) -> DataFrame:
        """Read an entity's records as string columns, including ``batch_id``. Defaults to all committed batches."""
        partitions = [
            (batch, contract.name)
            for batch in (self.committed() if batch_ids is None else batch_ids)
        ]
        return self._scan(partitions, "json", contract.text_schema).select(
            "batch_id", *contract.field_names
        )

    def _encode(self, entity: str, df: DataFrame) -> DataFrame:
        fields = self._contracts[entity].field_names
        if missing := sorted(set(fields) - set(df.columns)):
            raise LandingRejectedError(f"the {entity} extract lacks {missing}")
        json_line = canonical_json(fields).alias("value")
        return cast_to_strings(df, fields).select(
            "batch_id", F.lit(entity).alias("entity"), json_line
        )

    def _write(
        self, lines: DataFrame, entity: str, partitions: Sequence[_PartitionKey]
    ) -> None:
        """Write to a staging directory and then rename, so each entity partition appears atomically."""
        with (self._root / "bronze").temporary("_staging") as staging_dir:
            writer = (
                _filter_partitions(lines, entity, partitions)
                .drop("entity")
                .write.partitionBy("batch_id")
            )
            writer.text(staging_dir.path, compression=self._compression)
            for batch in _get_entity_batch_ids(entity, partitions):
                staged_partition = staging_dir / f"batch_id={batch}"
                if not staged_partition.exists():
                    staged_partition.create("part-empty.txt", b"")
                if not staged_partition.move_to(
                    self._root / _entity_path(batch, entity)
                ):
                    raise ConcurrentWriteError(
                        f"another writer is landing batch {batch}"
                    )

    def _measure_stored(
        self, partitions: Sequence[_PartitionKey]
    ) -> dict[_PartitionKey, ManifestEntry]:
        return _compute_manifest_entries(
            self._scan(partitions, "text", "value string"), partitions
        )

    def _scan(
        self, partitions: Sequence[_PartitionKey], file_format: str, data_schema: str
    ) -> DataFrame:
        schema = f"{data_schema}, batch_id string, entity string"
        if not partitions:
            return empty_frame(self._spark, schema)
        paths = [f"{self._root.path}/{_entity_path(*key)}" for key in partitions]
        return self._spark.read.load(
            paths, file_format, schema, basePath=f"{self._root.path}/bronze"
        )


def _batch_path(batch_id: str) -> str:
    if not re.fullmatch(SAFE_BATCH_ID, batch_id):
        raise LandingRejectedError(f"unsafe batch id {batch_id!r}")
    return f"bronze/batch_id={batch_id}"


def _entity_path(batch_id: str, entity: str) -> str:
    return f"{_batch_path(batch_id)}/entity={entity}"


def _get_entity_batch_ids(
    entity: str, partitions: Sequence[_PartitionKey]
) -> list[str]:
    return [batch for batch, name in partitions if name == entity]


def _filter_partitions(
    lines: DataFrame, entity: str, partitions: Sequence[_PartitionKey]
) -> DataFrame:
    return lines.filter(
        F.col("batch_id").isin(_get_entity_batch_ids(entity, partitions))
    )


def _compute_manifest_entries(
    lines: DataFrame, partitions: Sequence[_PartitionKey]
) -> dict[_PartitionKey, ManifestEntry]:
    """Compute the row count and checksum of each (batch, entity) partition."""
    if not partitions:
        return {}
    totals = (
        lines.groupBy("batch_id", "entity")
        .agg(F.count("*"), content_digest("value"))
        .collect()
    )
    stats = {(batch, entity): metrics for batch, entity, *metrics in totals}
    return {
        key: ManifestEntry(_entity_path(*key), *stats.get(key, (0, EMPTY_DIGEST)))
        for key in partitions
    }
