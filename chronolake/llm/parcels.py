"""Batch many small records into compressed blocks for shuffling.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would cost several times the size of the
text. Instead, all records that an input chunk produces for a shard go into one row, as a compressed columnar block.

Within a task, a table of records is a 2D integer array with one row per field, and the first field is the key.
An integer ``keys`` argument gives the number of leading fields that form the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import zstandard

from chronolake.llm.arrays import find_run_starts, mix_bits

RECORDS_AT_ONCE = 2**19


def pack(table: np.ndarray) -> bytes:
    """Serialize a table by delta-encoding its keys and compressing each field's significant byte planes separately.

    The second field is also delta-encoded if it is non-decreasing within each run of equal keys.
    """
    encoded = table.astype("<i8", order="C")
    encoded[0, 1:] -= table[0, :-1]
    has_secondary_deltas = False
    if len(table) > 1:
        secondary_deltas = encoded[1, 1:] - encoded[1, :-1] * (encoded[0, 1:] == 0)
        if has_secondary_deltas := bool(secondary_deltas.min(initial=0) >= 0):
            encoded[1, 1:] = secondary_deltas
    min_values = encoded.min(axis=1, initial=0)
    encoded -= min_values[:, None]
    widths = [
        (max_value.bit_length() + 7) // 8
        for max_value in encoded.view("<u8").max(axis=1, initial=0).tolist()
    ]

    header = np.array(
        [table.shape[1], has_secondary_deltas, *widths, *min_values], "<i8"
    ).tobytes()
    stream = zstandard.ZstdCompressor(1).compressobj(
        len(header) + sum(widths) * table.shape[1]
    )
    field_bytes = encoded.view(np.uint8).reshape(*encoded.shape, 8)
    planes = (
        field[:, byte].copy()
        for field, width in zip(field_bytes, widths)
        for byte in range(width)
    )
    # Flush after each plane: a zstd block uses one entropy code, and planes rarely have similar byte distributions.
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in (header, *planes)
    ]
    return b"".join([bytes([len(table)]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a table produced by ``pack``."""
    num_fields = packed[0]
    data = zstandard.decompress(packed[1:])
    header = np.frombuffer(data, "<i8", 2 + 2 * num_fields)
    (num_records, has_secondary_deltas), (widths, min_values) = header[:2], header[
        2:
    ].reshape(2, num_fields)
    table = np.zeros((num_fields, num_records), "<i8")
    planes = iter(
        np.frombuffer(data, np.uint8, offset=header.nbytes).reshape(
            widths.sum(), num_records
        )
    )
    for field, width in zip(
        table.view(np.uint8).reshape(num_fields, num_records, 8), widths
    ):
        for byte in range(width):
            field[:, byte] = next(planes)
    for field in np.flatnonzero(min_values):
        table[field] += min_values[field]
    np.cumsum(table[0], out=table[0])
    if has_secondary_deltas and num_records:
        starts = find_run_starts(table[0])
        table[1, starts[1:]] -= np.add.reduceat(table[1], starts)[:-1]
        np.cumsum(table[1], out=table[1])
    return table


def partition_by_shard(
    table: np.ndarray, keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition a table's records by ``keys``, preserving their order within each shard."""
    shard_ids = (mix_bits(mix_bits(keys.astype(np.uint64))) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise([*find_run_starts(shard_ids[order]), len(order)]):
        yield int(shard_ids[order[start]]), table.take(order[start:end], axis=1)


def sort_by_key(table: np.ndarray, keys: int = 1) -> np.ndarray:
    """Sort records by key. Composite keys are bit-packed into one integer when they fit, which sorts faster."""
    bits_per_field = 63 // keys
    if keys > 1 and (table[:keys] >> bits_per_field).any():
        return table.take(np.lexsort(table[:keys][::-1]), axis=1)
    return table.take(
        np.argsort(
            reduce(lambda acc, field: acc << bits_per_field | field, table[:keys])
        ),
        axis=1,
    )


def sum_by_key(tables: list[np.ndarray], keys: int = 1) -> np.ndarray:
    """Group records by key and sum the remaining fields. The result is sorted by key."""
    table = sort_by_key(np.concatenate(tables, axis=1), keys)
    is_group_start = np.ones(table.shape[1], bool)
    is_group_start[1:] = (table[:keys, 1:] != table[:keys, :-1]).any(axis=0)
    starts = np.flatnonzero(is_group_start)
    return np.vstack(
        [
            table[:keys].take(starts, axis=1),
            np.add.reduceat(table[keys:], starts, axis=1),
        ]
    )


def iter_partial_sums(
    tables: Iterable[np.ndarray], keys: int = 1
) -> Iterator[np.ndarray]:
    """Yield partial sums by key over bounded batches of records. A key may appear in more than one result."""
    buffer, num_records = [], 0
    for table in tables:
        buffer.append(table)
        if (num_records := num_records + table.shape[1]) >= RECORDS_AT_ONCE:
            yield sum_by_key(buffer, keys)
            buffer, num_records = [], 0
    if num_records:
        yield sum_by_key(buffer, keys)


def total(blocks: Iterable[bytes], fields: int, keys: int = 1) -> np.ndarray:
    """Sum a stream of packed tables by key. Memory usage grows only with the number of distinct keys."""
    sums = np.zeros((fields, 0), np.int64)
    for table in iter_partial_sums(map(unpack, blocks), keys):
        sums = sum_by_key([sums, table], keys) if sums.size else table
    return sums
