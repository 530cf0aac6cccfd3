"""UTC calendar fields of timestamps, and exact conversion of instants to and from Python."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import quoted

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_day(column: str) -> Column:
    """The UTC date of a timestamp."""
    return expr(_utc_date_sql(column))


def utc_month(column: str) -> Column:
    """The first day of a timestamp's UTC month."""
    return expr(f"trunc({_utc_date_sql(column)}, 'month')")


def date_key(column: str) -> Column:
    """A timestamp's UTC date as the number yyyyMMdd."""
    day = _utc_date_sql(column)
    return expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def month_key(column: str) -> Column:
    """A timestamp's UTC month as the number yyyyMM, or 0 without one. Partitions large tables."""
    day = _utc_date_sql(column)
    return expr(f"coalesce(year({day}) * 100 + month({day}), 0)")


def to_micros(moment: datetime) -> int:
    """Microseconds since 1970 of a datetime that carries its zone."""
    return (moment - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """The UTC datetime that ``unix_micros`` stands for."""
    return _EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime) -> Column:
    """A timestamp literal for a datetime that carries its zone."""
    return expr(f"timestamp_micros({to_micros(moment)})")


def _utc_date_sql(column: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({quoted(column)}) / 86400)))"
