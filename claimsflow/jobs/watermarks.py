"""Watermarks that track the latest file modification time loaded for each entity.

The table is append-only, and an entity's watermark is its maximum timestamp. As a result, a write
cannot be partially applied, affect another entity or move a watermark backwards.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros

from claimsflow.functions.dates import from_micros, instant
from claimsflow.schemas import WATERMARKS
from claimsflow.session import create_small_df
from claimsflow.sources.landing import LandingFolder
from claimsflow.sources.table import Table

# The watermark of an entity before its first load.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


def get_current_watermarks(history: DataFrame) -> DataFrame:
    """Return each ``entity_name`` and its current ``watermark`` from the watermark table's rows."""
    latest = coalesce(F.max("last_watermark_utc"), instant(INITIAL_WATERMARK))
    return history.groupBy("entity_name").agg(latest.alias("watermark"))


def read_watermark(table: Table, entity: str) -> datetime | None:
    """Return the entity's watermark, or None if it isn't registered."""
    if not table.exists():
        return None
    entity_history = table.read().where(col("entity_name") == entity)
    row = (
        get_current_watermarks(entity_history).select(unix_micros("watermark")).first()
    )
    return from_micros(row[0]) if row else None


def register_entity(table: Table, entity: str) -> datetime:
    """Return the entity's watermark, initializing it to ``INITIAL_WATERMARK`` if it has none."""
    return read_watermark(table, entity) or _write_watermark(
        table, entity, INITIAL_WATERMARK
    )


def latest_file_time(landing: LandingFolder) -> datetime | None:
    """Return the latest modification time in a landing folder, or None if it has no files."""
    (micros,) = landing.listing().agg(unix_micros(F.max("modified_at"))).first()
    return None if micros is None else from_micros(micros)


def advance_watermark(
    table: Table, entity: str, file_time: datetime | None
) -> datetime | None:
    """Advance a registered entity's watermark to ``file_time``, and return the current watermark.

    Pass a file modification time. Using wall-clock time would skip files that arrived mid-run.
    """
    current = read_watermark(table, entity)
    if current is None or file_time is None or file_time <= current:
        return current
    return _write_watermark(table, entity, file_time)


def _write_watermark(table: Table, entity: str, watermark: datetime) -> datetime:
    row = {"entity_name": entity, "last_watermark_utc": watermark}
    table.append(create_small_df(table.spark, [row], WATERMARKS))
    return watermark
