"""Text normalization for common word obfuscations: case, accents, homoglyphs and leetspeak."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc

# Maps Cyrillic and Greek letters, digits and symbols to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεηικνορτυχωıɑɡ", "abenikvoptuxwiag")),
    **dict(zip("0134578$", "oieastbs")),
}
# Context-dependent rules: numbers and symbol runs are not words, and some symbols map to letters only inside a word.
_CONTEXT_REPLACEMENTS = ((r"\b[0-9]+\b|\${3,}", " "), (r"\b@\b", "a"), (r"\b!\b", "i"))
_INVISIBLE_CATEGORIES = ("Mn", "Cf")


class _FoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        normalized = unicodedata.normalize("NFKD", chr(code_point)).casefold()
        visible = (
            char
            for char in normalized
            if unicodedata.category(char) not in _INVISIBLE_CATEGORIES
        )
        self[code_point] = "".join(
            _HOMOGLYPHS.get(char, char if char.isalnum() else " ") for char in visible
        )
        return self[code_point]


def fold_texts(texts: pa.Array) -> list[str]:
    """Convert non-null texts to normalized words, with a single space before and after each word."""
    for pattern, replacement in _CONTEXT_REPLACEMENTS:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    table = _FoldingTable()
    return [
        " ".join(["", *text.translate(table).split(), ""]) for text in texts.to_pylist()
    ]
