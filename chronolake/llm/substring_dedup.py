"""Exact substring deduplication by streaming text through suffix automata of reference shards.

A window is ``min_words`` consecutive words. It is a duplicate if the same words also start earlier: in a document with
a smaller id, or earlier in the same one. Streaming every document through the automata of the whole corpus would be
quadratic, so text is routed only to the shard that can contain its match:

1. Every window gets an anchor (a minimizer): the smallest hash among its shorter n-grams. Equal windows have equal
   anchors, and adjacent windows usually share one. A window whose anchor occurs once is not a duplicate.
2. An anchor is assigned to the reference shard in which it first occurs. A shard is a bounded segment of one document.
3. Passages with a later occurrence are streamed through that shard's automaton, whose matching statistics give the
   maximal duplicate spans. Automata of hot shards are broadcast; for the rest, passages are shuffled to their shard.

Windows that share an anchor with the shard but not its words may still equal each other. They are reprocessed with the
hash of the whole window as anchor. Hashes are only used for routing: every removal is based on comparing the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.arrays import (
    get_segment_positions,
    hash_windows,
    find_run_starts,
    split_words,
    hash_words,
)
from chronolake.llm.corpus import select_texts_with_ids, select_texts
from chronolake.llm.joins import (
    MAX_HOT_KEYS,
    compute_salt_counts,
    replicate_for_salts,
    add_salt,
    prefilter_by_ids,
    salted_join,
)
from chronolake.llm.staging import staged
from chronolake.llm.suffix_automaton import (
    Automaton,
    add_passage,
    matching_statistics,
    new_automaton,
)
from chronolake.llm.tasks import Rows, map_chunks, map_groups, map_rows
from chronolake.operators.frames import create_report_frame, union_all
from chronolake.scratch import materialize, observe_metrics

MIN_WORDS = 20
BROADCAST_WORDS = 100_000
_ANCHOR_WORDS = 8
_SHARD_WINDOWS = 8192
_WORDS_PER_LANE = 200_000
_VERDICTS = "doc_id bigint, start int, end int, undecided string"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, the ``text`` with duplicate windows removed, ``n_words`` and ``n_removed``.

    Duplicates are detected on the original input, so the first occurrence of a passage is always kept. Words are
    removed with their trailing whitespace; everything else is unchanged. Null text is treated as empty, and long texts
    are not truncated. Each input row gives one output row: duplicate rows do not match each other, and rows without an
    id are neither matched nor modified. Other columns are ignored, and empty input gives an empty result.
    """

    def remove_spans(rows: Rows) -> Iterator[tuple]:
        for doc_id, text, spans in rows:
            raw = text.encode()
            if not spans:
                yield doc_id, text, len(raw.split()), 0
                continue
            words = _WORD_AND_SPACE.findall(raw)
            for span in spans:
                span_slice = slice(span["start"], span["end"])
                words[span_slice] = [b""] * len(words[span_slice])
            indent = raw[: len(raw) - len(raw.lstrip())]
            yield doc_id, (indent + b"".join(words)).decode(), len(words), words.count(
                b""
            )

    docs_with_spans = select_texts(docs).join(
        repeated_spans(docs, min_words, broadcast_words), "doc_id", "left"
    )
    return map_rows(
        docs_with_spans,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
        remove_spans,
    )


@staged
def repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate windows, with the sorted word ``spans`` that they cover.

    Spans have a ``start`` and an exclusive ``end``, and may overlap. ``broadcast_words`` limits the total number of
    words in the broadcast automata; it only affects where matching runs, not the result.
    """
    pending = select_texts_with_ids(docs).select(
        "doc_id", F.lit(0).alias("start"), "text"
    )
    span_dfs = []
    for pass_no in count():
        routes = _routes(
            pending,
            min_words,
            min_words if pass_no else min(_ANCHOR_WORDS, min_words),
            seed=pass_no,
        )
        passages = materialize(
            _extract_routed_passages(pending, routes, min_words), "passages"
        )
        results, metrics = observe_metrics(
            _match_passages(passages, min_words, broadcast_words),
            undecided=F.count("undecided"),
        )
        results = materialize(results, "verdicts")
        span_dfs.append(results.filter(F.isnull("undecided")))
        if not metrics.get["undecided"]:
            break
        pending = results.filter(F.isnotnull("undecided")).selectExpr(
            "doc_id", "start", "undecided as text"
        )
    return (
        union_all(span_dfs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )


@staged
def _routes(
    texts: DataFrame, min_words: int, anchor_words: int, seed: int
) -> DataFrame:
    """For each text, list the runs of windows with a non-unique anchor and the shard where that anchor first occurs."""

    def compute_anchors(chunk: pa.RecordBatch) -> tuple:
        words = split_words(chunk["text"])
        text_idx, position = get_segment_positions(
            np.maximum(np.diff(words.offsets) - min_words + 1, 0)
        )
        hashes = hash_windows(hash_words(words, seed), anchor_words)
        indices = words.offsets[text_idx] + position
        if len(indices):
            indices = (
                indices
                + sliding_window_view(hashes, min_words - anchor_words + 1).argmin(
                    axis=1
                )[indices]
            )
        runs = find_run_starts(indices)
        keys = chunk.select(["doc_id", "start"]).take(text_idx[runs])
        return (
            *keys.columns,
            position[runs],
            np.diff(runs, append=len(indices)),
            hashes[indices[runs]].view(np.int64),
        )

    anchors = map_chunks(
        texts,
        "doc_id bigint, start int, first int, windows int, anchor bigint",
        compute_anchors,
    )
    anchors = materialize(anchors, "anchors")
    shard = F.struct(
        F.col("doc_id").alias("owner"),
        F.expr(f"(start + first) div {_SHARD_WINDOWS}").alias("stretch"),
    )
    shared_anchors = anchors.groupBy("anchor").agg(
        F.min(shard).alias("shard"), F.count("*").alias("size")
    )
    shared_anchors = materialize(shared_anchors.filter("size > 1"), "shared-anchors")
    routed = salted_join(
        anchors, shared_anchors, "anchor", "doc_id", sizes=shared_anchors
    )
    route = F.array(
        "first",
        "windows",
        "shard.owner",
        "shard.stretch",
        (F.col("shard") != shard).cast("bigint"),
    )
    return routed.groupBy("doc_id", "start").agg(
        F.flatten(F.sort_array(F.collect_set(route))).alias("routes")
    )


def _extract_routed_passages(
    texts: DataFrame, routes: DataFrame, min_words: int
) -> DataFrame:
    """Extract a passage for each run of windows routed to one shard. A shard's own passages are its reference text."""

    def extract_passages(chunk: pa.RecordBatch) -> Iterator[tuple]:
        passages = []
        for doc_id, start, text, flat_routes in zip(
            *chunk.drop_columns("routes").to_pydict().values(), chunk["routes"]
        ):
            words = text.encode().split()
            runs = flat_routes.values.to_numpy().reshape(-1, 5)
            firsts = runs[:, 0]
            ends = runs[:, 0] + runs[:, 1]
            targets = runs[:, 2:]
            breaks = np.flatnonzero(
                (firsts[1:] != ends[:-1]) | (targets[1:] != targets[:-1]).any(axis=1)
            )
            heads = np.append(0, breaks + 1)
            tails = np.append(breaks, len(runs) - 1)
            for first, end, (owner_id, segment, is_later) in zip(
                firsts[heads], ends[tails], targets[heads].tolist()
            ):
                shard = f"{owner_id}/{segment}"
                passage = words[first : end + min_words - 1]
                passages.append(
                    (
                        shard,
                        bool(is_later),
                        doc_id,
                        start + first,
                        len(passage),
                        b" ".join(passage),
                    )
                )
        return zip(*passages)

    schema = "shard string, is_later boolean, doc_id bigint, start int, n_words int, words binary"
    return map_chunks(
        prefilter_by_ids(texts, routes).join(routes, ["doc_id", "start"]),
        schema,
        extract_passages,
    )


def _match_passages(
    passages: DataFrame, min_words: int, broadcast_words: int
) -> DataFrame:
    """Return the duplicate spans of the passages, plus the unresolved spans with their text in ``undecided``."""
    spark = passages.sparkSession
    size, demand = (
        F.sum(F.when(F.col("is_later") == is_later, F.col("n_words")))
        for is_later in (False, True)
    )
    shard_stats = materialize(
        passages.groupBy("shard").agg(size.alias("size"), demand.alias("demand")),
        "shards",
    )
    references = passages.filter("not is_later")
    candidates = passages.filter("is_later")
    automata = spark.sparkContext.broadcast(
        _build_broadcast_automata(references, shard_stats, broadcast_words)
    )
    hot_shards = F.broadcast(
        create_report_frame(
            spark, [{"shard": name} for name in automata.value], "shard string"
        )
    )

    def match_broadcast(rows: Rows) -> Iterator[tuple]:
        for row in rows:
            yield from _extract_maximal_spans(
                row,
                matching_statistics(automata.value[row.shard], row.words.split()),
                min_words,
            )

    def match_shuffled(rows: Rows) -> Iterator[tuple]:
        automaton = new_automaton()
        for row, _ in groupby(rows):
            match_lengths = (matching_statistics if row.is_later else add_passage)(
                automaton, row.words.split()
            )
            if row.is_later or row.lane == 0:
                yield from _extract_maximal_spans(row, match_lengths, min_words)

    salts = compute_salt_counts(
        shard_stats.join(hot_shards, "shard", "left_anti"),
        "shard",
        "demand",
        _WORDS_PER_LANE,
    )
    salted = add_salt(
        candidates.join(hot_shards, "shard", "left_anti"),
        salts,
        "shard",
        "doc_id",
        "start",
    )
    salted = replicate_for_salts(references, salts, "shard").unionByName(salted)
    matched = map_groups(
        salted,
        ["shard", "lane"],
        _VERDICTS,
        match_shuffled,
        order=["is_later", "doc_id", "start"],
    )
    return matched.union(
        map_rows(
            candidates.join(hot_shards, "shard", "left_semi"),
            _VERDICTS,
            match_broadcast,
        )
    )


def _build_broadcast_automata(
    references: DataFrame, shard_stats: DataFrame, word_budget: int
) -> dict[str, Automaton]:
    """Build the automata that avoid the most shuffling per broadcast word, up to ``word_budget`` words in total."""
    selected = []
    for shard in (
        shard_stats.filter("demand > 0")
        .orderBy(F.expr("size / demand"), "shard")
        .take(MAX_HOT_KEYS)
    ):
        if shard.size <= word_budget:
            selected.append({"shard": shard.shard})
            word_budget -= shard.size
    hot_shards = F.broadcast(
        create_report_frame(references.sparkSession, selected, "shard string")
    )
    automata = {}
    for row in sorted(
        references.join(hot_shards, "shard", "left_semi").distinct().collect(),
        key=attrgetter("start"),
    ):
        add_passage(
            automata.setdefault(row.shard, new_automaton()), bytes(row.words).split()
        )
    return automata


def _extract_maximal_spans(
    passage: tuple, match_lengths: list[int], min_words: int
) -> Iterator[tuple]:
    """Convert matching statistics to maximal spans. Unmatched windows in reference text are first occurrences."""
    offset, words = 0, None
    for is_duplicate, run in groupby(match_lengths[min_words - 1 :], min_words.__le__):
        num_windows = len(list(run))
        end = offset + num_windows + min_words - 1
        if is_duplicate:
            yield passage.doc_id, passage.start + offset, passage.start + end, None
        elif passage.is_later:
            words = words or passage.words.split()
            yield passage.doc_id, passage.start + offset, passage.start + end, b" ".join(
                words[offset:end]
            ).decode()
        offset += num_windows
