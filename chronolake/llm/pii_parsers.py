"""Parsers that expand an anchor match into a candidate PII span and validate it.

Each parser takes the text, the anchor's bounds, and ``floor``, the lowest offset a span may start at. It returns the
bounds of the consumed span and whether it is valid. Consumed text is never parsed again for the same PII kind.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", re.IGNORECASE
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_TAIL = re.compile(r"[0-9A-Fa-f:]*+")
_URL_TAIL = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_PERSONAL_URL = re.compile(
    r"^[^/@]+@|[?&](?:e?mail|user(?:name|_?id)?|\w{0,16}(?:token|key)|session|sig)=",
    re.I,
)
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}\Z"
)
_STREET_LOOKBACK_CHARS = 80
_CUE_SEPARATOR = r"""\.?(?: ?(?i:number|no\.?|nr\.?))?["']? ?[:=#]? ?["']?"""


def _make_email_parser(
    domain_pattern: re.Pattern, may_stand_apart: bool = False
) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        if may_stand_apart and start > floor and text[start - 1] == " ":
            start -= 1
        local_start = _scan_left(text, start, floor, _MAILBOX_CHARACTERS)
        domain_match = domain_pattern.match(text, end)
        return (
            (local_start, domain_match.end(), True)
            if local_start < start and domain_match
            else (start, end, False)
        )

    return parse


def _make_anchored_parser(
    pattern: re.Pattern, is_valid: Callable[[str], object] = bool
) -> Parser:
    """Build a parser that matches ``pattern`` at the start of the anchor."""

    def parse(text: str, start: int, end: int, _: int) -> ParseResult:
        match = pattern.match(text, start)
        return (
            (start, match.end(), bool(is_valid(match[0])))
            if match
            else (start, end, False)
        )

    return parse


def _make_cue_parser(
    value: str, is_valid: Callable[[str], object] = bool, joint: str = _CUE_SEPARATOR
) -> Parser:
    """Build a parser for the value after a context keyword. The keyword is not PII, so the span excludes it."""
    pattern = re.compile(f"{joint}({value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, _: int) -> ParseResult:
        match = None if text[start - 1 : start].isalpha() else pattern.match(text, end)
        return (
            (*match.span(1), bool(is_valid(match[1]))) if match else (start, end, False)
        )

    return parse


def _parse_url(text: str, start: int, end: int, _: int) -> ParseResult:
    """Parse a URL. It counts as PII only if it contains credentials or its query identifies a user or session."""
    match = _URL_TAIL.match(text, end)
    return (
        (start, match.end(), bool(_PERSONAL_URL.search(match[0])))
        if match
        else (start, end, False)
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    start = _scan_left(text, start, floor, _IPV6_CHARACTERS)
    end = _IPV6_TAIL.match(text, end).end()
    address = text[start:end]
    is_delimited = (
        not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()
    )
    return (
        start,
        end,
        is_delimited
        and len(list(filter(None, address.split(":")))) > 2
        and _is_ipv6(address),
    )


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _STREET_LOOKBACK_CHARS), start
    )
    is_street_suffix = text[start + 1].isupper() and not text[end : end + 1].isalpha()
    return (
        (match.start(), end, True)
        if match and is_street_suffix
        else (start, end, False)
    )


def _scan_left(text: str, start: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    """Validate a card number's length and Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


class Rule(NamedTuple):
    """A PII kind, its parser, and the lowercase anchors that trigger it."""

    kind: str
    anchors: Iterable[str]
    parse: Parser


RULES = (
    Rule("email", ["@"], _make_email_parser(_DOMAIN)),
    Rule("ip", string.digits, _make_anchored_parser(_DOTTED_NUMBERS, _is_ipv4)),
    Rule("card", string.digits, _make_anchored_parser(_GROUPED_DIGITS, _is_card)),
    Rule(
        "phone",
        ["+"],
        _make_anchored_parser(
            _INTERNATIONAL_NUMBER, lambda value: 9 <= len(_extract_digits(value)) <= 15
        ),
    ),
    Rule(
        "spelled_email",
        ["[at]", "(at)"],
        _make_email_parser(_SPELLED_DOMAIN, may_stand_apart=True),
    ),
    Rule("ipv6", [":"], _parse_ipv6),
    Rule(
        "url",
        [
            "http://",
            "https://",
            "ftp://",
            "ssh://",
            "mongodb://",
            "mysql://",
            "postgresql://",
        ],
        _parse_url,
    ),
    Rule(
        "street",
        [" avenue", " boulevard", " drive", " lane", " road", " street"],
        _parse_street_address,
    ),
    Rule(
        "local_phone",
        ["fax", "mobile", "phone", "tel", "telephone"],
        _make_cue_parser(
            r"[(0-9][ ().0-9-]{5,20}[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    Rule(
        "iban",
        ["iban"],
        _make_cue_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?", _is_iban
        ),
    ),
    Rule(
        "account", ["account", "acct"], _make_cue_parser(r"[0-9](?:[ -]?[0-9]){7,19}")
    ),
    Rule(
        "ssn",
        ["social security", "ssn"],
        _make_cue_parser(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    Rule(
        "secret",
        ["api_key", "apikey", "passwd", "password", "secret", "token"],
        _make_cue_parser(
            r"""[^\s"'<>,;]{7,}[^\s"'<>,;.]""",
            _extract_digits,
            joint=r"""["']? ?[:=] ?["']?""",
        ),
    ),
    Rule(
        "access_key",
        ["akia", "ghp_"],
        _make_anchored_parser(
            re.compile(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b")
        ),
    ),
)
