"""Strict reading of one JSON document inside a task.

``from_json`` rewrites ``1.50`` as ``1.5``, ignores whatever follows the first value and cannot tell a missing key from
a null. Landing needs all three, so documents from outside go through the standard library's decoder. This module is
sent to the executors by value and must import nothing from the package.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")


class RawNumber(str):
    """A JSON number, as it was written."""


def new_decoder() -> json.JSONDecoder:
    """Return a decoder that keeps the spelling of numbers, and fails on ``NaN`` and ``Infinity``."""
    return json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
    )


def read_array(
    decoder: json.JSONDecoder, text: str, fields: Sequence[str]
) -> dict | None:
    """Read an array of records."""
    elements = decoder.decode(text)
    return (
        _describe_elements(decoder, elements, text, fields)
        if isinstance(elements, list)
        else None
    )


def read_page(
    decoder: json.JSONDecoder, text: str, fields: Sequence[str]
) -> dict | None:
    """Read an object with an array of records in ``data`` and, in ``next``, a link or nothing."""
    page = decoder.decode(text)
    if (
        isinstance(page, dict)
        and isinstance(page.get("data"), list)
        and type(page.get("next")) in (str, type(None))
    ):
        return _describe_elements(decoder, page["data"], text, fields, under="data") | {
            "next": _sanitize_string(page.get("next")) or None
        }
    return None


def read_record(
    decoder: json.JSONDecoder, text: str, fields: Sequence[str]
) -> tuple | None:
    """Read a single record; absent fields are null."""
    record = decoder.decode(text)
    if not isinstance(record, dict):
        return None
    values = tuple(map(record.get, fields))
    return (
        values
        if _can_pass_through([values], text)
        else _extract_raw_values(decoder, text, fields)
    )


def read_manifest(
    decoder: json.JSONDecoder, text: str, entities: Sequence[str]
) -> dict | None:
    """Read what an archive's manifest claims about each entity. A value of the wrong type counts as absent."""
    manifest = decoder.decode(text)
    if not isinstance(manifest, dict) or not isinstance(
        listed := manifest.get("entities"), dict
    ):
        return None
    claims = {
        entity: {
            "key": _sanitize_string(claim.get("key")),
            "sha256": _sanitize_string(claim.get("sha256")),
            "rows": (
                float(claim["rows"])
                if isinstance(claim.get("rows"), RawNumber)
                else None
            ),
        }
        for entity in entities
        if isinstance(claim := listed.get(entity), dict)
    }
    return claims | {
        "batch_id": _sanitize_string(manifest.get("batch_id")),
        "right_entities": listed.keys() == set(entities),
    }


def _describe_elements(
    decoder: json.JSONDecoder,
    elements: list,
    text: str,
    fields: Sequence[str],
    under: str = "",
) -> dict:
    """Describe the structure of an array's elements, and give their values if all are complete records."""
    layouts = {tuple(element) for element in elements if isinstance(element, dict)}
    not_object = not all(isinstance(element, dict) for element in elements)
    missing = [name for name in fields if any(name not in layout for layout in layouts)]
    extra = {
        _sanitize_string(name)
        for layout in layouts
        for name in layout
        if name not in fields
    }
    records = (
        None
        if not_object or missing
        else [tuple(map(element.get, fields)) for element in elements]
    )
    if records and not _can_pass_through(records, text):
        array = _parse_object_members(decoder, text)[under] if under else text
        records = [
            _extract_raw_values(decoder, element, fields)
            for element in _split_json_container(decoder, array)
        ]
    return {
        "elements": len(elements),
        "not_object": not_object,
        "missing_field": missing,
        "extra_field": sorted(extra),
        "records": records,
    }


def _can_pass_through(records: list[tuple], text: str) -> bool:
    """Tell whether decoded values can be passed on as they are."""
    kinds = {type(value) for record in records for value in record}
    return kinds <= {str, RawNumber, type(None)} and not _SURROGATE_ESCAPE.search(text)


def _extract_raw_values(
    decoder: json.JSONDecoder, text: str, fields: Sequence[str]
) -> tuple:
    members = _parse_object_members(decoder, text)
    written = (members.get(name, "null") for name in fields)
    return tuple(
        (
            _sanitize_string(decoder.decode(value))
            if value.startswith(('"', "null"))
            else value
        )
        for value in written
    )


def _parse_object_members(decoder: json.JSONDecoder, text: str) -> dict[str, str]:
    pieces = _split_json_container(decoder, text)
    return dict(zip(map(decoder.decode, pieces[::2]), pieces[1::2]))


def _split_json_container(decoder: json.JSONDecoder, text: str) -> list[str]:
    """Cut a well-formed array into the texts of its elements, or an object into those of its keys and values."""
    pieces = []
    end = _SEPARATORS.match(text).end() + 1
    while text[start := _SEPARATORS.match(text, end).end()] not in "]}":
        end = decoder.raw_decode(text, start)[1]
        pieces.append(text[start:end])
    return pieces


def _sanitize_string(value: object) -> str | None:
    """Return a JSON string with any half of a surrogate pair replaced, and null for other values."""
    return value.encode(errors="replace").decode() if type(value) is str else None
