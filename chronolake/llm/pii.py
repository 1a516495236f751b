"""Detect and redact personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass finds the anchors for every PII kind: at signs, digits, URL schemes and context keywords. The
parsers in ``pii_parsers`` run only at those anchors, so clean text costs a single scan. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chronolake.llm.corpus import select_texts
from chronolake.llm.pii_parsers import RULES
from chronolake.llm.tasks import prefer_small_batches

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in its full text, each with ``kind``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by kind in ``RULES`` order, then by start.
    Only spans of different kinds can overlap. Null or empty text has no spans. The output has exactly one row per
    input row, including duplicates and rows with a null id. Other columns are ignored.
    """
    spans = _build_scan_column(
        docs,
        "array<struct<kind: string, start: int, end: int>>",
        lambda _, matches: matches,
    )
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, preserving all rows and other columns.

    Overlapping spans are merged into one placeholder, named after the span that starts first. Text is scanned in full
    regardless of length. Null text, empty text and empty input are returned unchanged.
    """
    return docs.withColumn("text", _build_scan_column(docs, "string", _redact_spans))


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and the rules it triggers."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for rule in RULES for anchor in rule.anchors}:
        parsers = [
            (rule_idx, rule.parse)
            for rule_idx, rule in enumerate(RULES)
            if anchor in list(rule.anchors)
        ]
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    """Find the PII spans in a text by expanding its anchors from left to right."""
    matches, cursors = [], [0] * len(RULES)
    # Lowercasing bytes affects only ASCII letters, so character offsets are preserved.
    for last_idx, (length, parsers) in automaton.iter(text.encode().lower().decode()):
        for rule_idx, parse in parsers:
            if last_idx + 1 - length >= cursors[rule_idx]:
                start, cursors[rule_idx], is_valid = parse(
                    text, last_idx + 1 - length, last_idx + 1, cursors[rule_idx]
                )
                if is_valid:
                    matches.append((rule_idx, start, cursors[rule_idx]))
    return [
        (RULES[rule_idx].kind, start, end) for rule_idx, start, end in sorted(matches)
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_scan_column(
    docs: DataFrame, return_type: str, postprocess: Callable[[str, list[Span]], object]
) -> Column:
    prefer_small_batches(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        for batch in batches:
            texts = (text.as_py() for text in batch)
            results = (
                None if text is None else postprocess(text, find_spans(automaton, text))
                for text in texts
            )
            yield pa.array(results, arrow_type, size=len(batch))

    return F.arrow_udf(scan, return_type)(F.col("text").cast("string"))
