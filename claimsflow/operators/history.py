"""SCD Type 2 history: a new row version starts whenever a tracked column changes.

Snapshots are deduplicated by key before any window runs. Each window partition therefore holds at
most one row per snapshot, regardless of duplicates in the source.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, lead, lit, struct, when

from claimsflow.functions.dates import instant
from claimsflow.functions.text import row_hash
from claimsflow.operators.dedupe import dedupe_dimension
from claimsflow.operators.joins import anti_join, lookup

START_COLUMN = "effective_start_date"
END_COLUMN = "effective_end_date"

# Takes a DataFrame and key columns, and returns one row per key.
DedupeFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class ScdConfig:
    """The business key, tracked columns and snapshot timestamp column of an SCD Type 2 table."""

    key: str
    tracked: tuple[str, ...]
    time: str = "snapshot_at"


def add_row_hash(df: DataFrame, config: ScdConfig) -> DataFrame:
    """Add ``_row_hash``, the hash of the tracked columns."""
    return df.withColumn("_row_hash", row_hash(config.tracked))


def current_rows(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.where("is_current")


def detect_changes(
    snapshot: DataFrame, current: DataFrame, config: ScdConfig
) -> DataFrame:
    """Deduplicate a snapshot by key and classify each row against its current version.

    Adds ``_row_hash``, ``change_type`` (``new``, ``changed`` or ``unchanged``) and
    ``predecessor``, a struct with the version it was compared with.
    """
    existing = current.select(config.key, struct("*").alias("predecessor"))
    incoming = dedupe_dimension(snapshot, config.key)
    joined = lookup(incoming, existing, config.key, match_nulls=True)
    predecessor = col("predecessor")
    tracked = struct(*(predecessor[column].alias(column) for column in config.tracked))
    previous = when(predecessor.isNotNull(), tracked)
    return _classify_changes(joined.withColumn("_before", previous), config)


def classify_snapshots(
    snapshots: DataFrame, config: ScdConfig, dedupe: DedupeFn = dedupe_dimension
) -> DataFrame:
    """Return one row per key and snapshot, classified against that key's previous row."""
    window = Window.partitionBy(config.key).orderBy(config.time)
    deduped = dedupe(snapshots, config.key, config.time)
    previous = lag(struct(*config.tracked)).over(window)
    return _classify_changes(deduped.withColumn("_before", previous), config)


def get_rows_to_insert(changes: DataFrame) -> DataFrame:
    """Return the new and changed rows, each of which starts a version."""
    return changes.where("change_type != 'unchanged'").drop(
        "change_type", "predecessor"
    )


def build_history(
    snapshots: DataFrame, config: ScdConfig, dedupe: DedupeFn = dedupe_dimension
) -> DataFrame:
    """Build the full history in one pass, equivalent to merging ``snapshots`` sequentially."""
    versions = get_rows_to_insert(classify_snapshots(snapshots, config, dedupe))
    return _close_superseded_versions(
        versions.withColumn(START_COLUMN, col(config.time)).drop(config.time), config
    )


def build_initial_history(
    snapshot: DataFrame, config: ScdConfig, as_of: datetime
) -> DataFrame:
    """Build a history with one open version per key in ``snapshot``."""
    return _open_versions(
        add_row_hash(dedupe_dimension(snapshot, config.key), config), as_of
    )


def apply_changes(
    current: DataFrame, changes: DataFrame, replaced_keys: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Apply the output of ``detect_changes`` and return the (closed, current) versions.

    A replaced version ends at ``as_of``, when its successor starts. Absent keys stay current.
    """
    replaced = changes.where("change_type = 'changed'").select("predecessor.*")
    closed = _with_end_date(replaced, instant(as_of))
    retained = anti_join(current, replaced_keys, match_nulls=True)
    return closed, retained.unionByName(
        _open_versions(get_rows_to_insert(changes), as_of)
    )


def join_as_of(df: DataFrame, history: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add ``version``, a struct with the version of ``key`` effective at each row's ``time_col``.

    Rows that predate a key's history match its first version.
    """
    versions = history.select(
        key,
        struct(*history.columns).alias("version"),
        lag(START_COLUMN)
        .over(Window.partitionBy(key).orderBy(START_COLUMN))
        .isNull()
        .alias("_is_first"),
    )
    is_effective = f"""
        _time IS NOT NULL
        AND (_is_first OR version.{START_COLUMN} <= _time)
        AND (version.{END_COLUMN} IS NULL OR _time < version.{END_COLUMN})
    """
    timestamped = df.withColumn("_time", col(time_col))
    return lookup(timestamped, versions, key, where=is_effective).drop(
        "_time", "_is_first"
    )


def find_invalid_versions(history: DataFrame, key: str) -> DataFrame:
    """Return versions that leave a gap, overlap the next one, or have a wrong ``is_current``."""
    next_start = lead(START_COLUMN).over(Window.partitionBy(key).orderBy(START_COLUMN))
    is_valid = f"""
        {END_COLUMN} <=> _next
        AND is_current <=> (_next IS NULL)
        AND coalesce({START_COLUMN} < _next, {START_COLUMN} IS NOT NULL)
    """
    return (
        history.withColumn("_next", next_start).where(f"NOT ({is_valid})").drop("_next")
    )


def _classify_changes(df: DataFrame, config: ScdConfig) -> DataFrame:
    previous = col("_before")
    change_type = (
        when(previous.isNull(), "new")
        .when(previous.eqNullSafe(struct(*config.tracked)), "unchanged")
        .otherwise("changed")
    )
    return (
        add_row_hash(df, config).withColumn("change_type", change_type).drop("_before")
    )


def _close_superseded_versions(versions: DataFrame, config: ScdConfig) -> DataFrame:
    return _with_end_date(
        versions,
        lead(START_COLUMN).over(Window.partitionBy(config.key).orderBy(START_COLUMN)),
    )


def _open_versions(df: DataFrame, as_of: datetime) -> DataFrame:
    return _with_end_date(
        df.withColumn(START_COLUMN, instant(as_of)), lit(None).cast("timestamp")
    )


def _with_end_date(versions: DataFrame, end_date: Column) -> DataFrame:
    return versions.withColumn(END_COLUMN, end_date).withColumn(
        "is_current", isnull(END_COLUMN)
    )
