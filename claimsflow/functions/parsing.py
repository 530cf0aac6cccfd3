"""Strict parsers for raw strings. Malformed, invalid or out-of-range values become null.

Each parser validates against a regex before casting. Spark's casts alone are too permissive for
the feeds (``1e3``, ``yes``, ``2025-3``), and each failed cast incurs the cost of an exception.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import quoted
from claimsflow.schemas import MONEY

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DAY}T\d\d:\d\d:\d\d"

# Maps each fill date format used by the claim feeds to its validation regex.
FILL_DATE_FORMATS = {
    "yyyy-MM-dd": _ISO_DAY,
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "dd-MMM-yyyy": rf"\d\d-[A-Za-z]{{3}}-{_YEAR}",
    "yyyy-MM-dd'T'HH:mm:ss": _ISO_TIME,
}

# Suffixes that make ISO strings castable as UTC timestamps, which is much faster than format parsing.
_ISO_SUFFIXES = {_ISO_DAY: "T00:00:00Z", _ISO_TIME: "Z"}


def parse_fill_date(column: str) -> Column:
    """Parse a UTC timestamp in any of ``FILL_DATE_FORMATS``."""
    return _parse_timestamp(column, FILL_DATE_FORMATS)


def parse_iso_time(column: str) -> Column:
    """A UTC timestamp from text such as ``2025-03-08T09:00:00``."""
    return _parse_timestamp(column, ["yyyy-MM-dd'T'HH:mm:ss"])


def parse_integer(column: str) -> Column:
    """Parse an integer, allowing an optional sign and surrounding spaces."""
    return _cast_if_matches(column, r" *[+-]?\d+ *", "int")


def parse_magnitude(column: str) -> Column:
    """Parse like ``parse_integer``, but return the absolute value."""
    digits = rf"regexp_extract({quoted(column)}, r'\A *[+-]?(\d+) *\z')"
    return expr(f"try_cast(nullif({digits}, '') AS int)")


def parse_money(column: str) -> Column:
    """Parse a plain decimal amount, rounding to cents with ties away from zero."""
    return _cast_if_matches(
        column, r" *[+-]?(\d+(\.\d*)?|\.\d+) *", MONEY.simpleString()
    )


def parse_flag(column: str) -> Column:
    """Parse a boolean from case-insensitive ``true`` or ``false``."""
    return _cast_if_matches(column, r" *(?i:true|false) *", "boolean")


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{quoted(column)} RLIKE r'\A{pattern}\z'"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return expr(
        f"IF({_full_match_sql(column, pattern)}, try_cast({quoted(column)} AS {data_type}), NULL)"
    )


def _parse_timestamp(column: str, formats: Iterable[str]) -> Column:
    branches = []
    for date_format in formats:
        pattern = FILL_DATE_FORMATS[date_format]
        if pattern in _ISO_SUFFIXES:
            parse_sql = f"try_cast({quoted(column)} || '{_ISO_SUFFIXES[pattern]}' AS timestamp_ltz)"
        else:
            parse_sql = (
                f"""try_to_timestamp({quoted(column)} || 'Z', "{date_format}X")"""
            )
        branches.append(f"WHEN {_full_match_sql(column, pattern)} THEN {parse_sql}")
    return expr(f"CASE {' '.join(branches)} END")
