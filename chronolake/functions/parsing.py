"""Field parsing rules. Each takes a trimmed string and returns the cleaned value, or null if it is invalid."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_EMAIL = r"[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "1")
FALSE_VALUES = ("false", "0")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def any_text(text: Column) -> Column:
    """Return the string unchanged."""
    return text


def non_empty(text: Column) -> Column:
    """Accept any non-empty string."""
    return F.when(text != "", text)


def title_case(text: Column) -> Column:
    """Convert each space-separated word to title case."""
    return F.initcap(F.lower(text))


def email_address(text: Column) -> Column:
    """Validate and lowercase an email address. It must have one ``@``, no whitespace and a dot inside its domain."""
    return F.when(matches(text, _EMAIL), F.lower(text))


def one_of(*choices: str) -> Callable[[Column], Column]:
    """Build a rule that uppercases its input and accepts only the given uppercase choices."""
    return lambda text: F.when(F.upper(text).isin(*choices), F.upper(text))


def parse_flag(text: Column) -> Column:
    """Parse a boolean strictly. A plain cast would also accept values such as ``yes`` and ``f``."""
    normalized = F.lower(text)
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def parse_positive_int(text: Column) -> Column:
    """Parse a positive 32-bit integer with no sign, fractional part or leading zero."""
    return F.when(matches(text, r"[1-9]\d{0,9}"), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse a price, rounding half up to two decimal places. Return null for negative prices or on overflow.

    Scientific notation is range-checked as a double first: rescaling ``1e-99999999`` as a decimal would stall a task.
    """
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 0.001, "0").when(magnitude < 1e17, text)
    number = F.when(matches(text, _DECIMAL), text).when(
        matches(text, _DECIMAL + _EXPONENT), scientific
    )
    price = number.try_cast(MONEY_TYPE)
    return F.when(~text.startswith("-") | (price == 0), price)


def parse_time(text: Column) -> Column:
    """Parse an ISO date, or a timestamp with optional fractional seconds and offset. The default time zone is UTC.

    The format is validated first because casting a time-only string uses today's date, making replays nondeterministic.
    """
    with_zone = (
        F.when(matches(text, _DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(matches(text, _DATE + _TIME + _OFFSET), text)
        .when(matches(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")
