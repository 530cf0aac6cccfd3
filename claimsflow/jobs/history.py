"""SCD Type 2 table maintenance: merge snapshots and backfill late-arriving ones."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, unix_micros

from claimsflow.functions.dates import from_micros, instant, to_micros
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators import history as versions
from claimsflow.operators.diff import diff_rows
from claimsflow.operators.history import END_COLUMN, START_COLUMN, ScdConfig
from claimsflow.operators.joins import (
    broadcast_if_small,
    key_bytes_sql,
    materialize_distinct_keys,
    semi_join,
)
from claimsflow.operators.sieve import KeySet
from claimsflow.schemas import TIMESTAMP, schema
from claimsflow.session import checkpoint_with_metrics, checkpoint, create_small_df
from claimsflow.sources.rewrite import PartitionRewrite

log = logging.getLogger(__name__)

_CURRENT_PARTITION = "current"
_CLOSED_PARTITION_PREFIX = "until-"


class LateSnapshotError(ValueError):
    """Raised when a snapshot predates a merged one or conflicts with one at the same timestamp."""


@dataclass(frozen=True)
class SnapshotCounts:
    """Counts of a snapshot's new, changed and unchanged keys relative to the history."""

    new: int
    changed: int = 0
    unchanged: int = 0

    @property
    def inserted(self) -> int:
        """The number of versions added."""
        return self.new + self.changed


class Scd2Table:
    """An SCD Type 2 silver table called ``name``, versioned according to ``scd_config``.

    Current versions share one partition, and closed versions are partitioned by the snapshot that
    closed them, so a merge reads and rewrites only the current partition. The control table
    ``NAME_snapshots`` records every merged snapshot, including those that changed nothing.
    """

    def __init__(self, lake: Lakehouse, name: str, scd_config: ScdConfig):
        self.table = lake.table("silver", name, partition_by=("version_period",))
        self.ledger = lake.table(
            "control", f"{name}_snapshots", schema(taken_at=TIMESTAMP)
        )
        self.tracking = scd_config

    def read(self) -> DataFrame:
        """Read all stored versions."""
        return self.table.read().drop("version_period")

    def merged_times(self) -> list[datetime]:
        """Return the timestamps of all merged snapshots, oldest first."""
        if not (self.ledger.exists() and self.table.exists()):
            return []
        rows = self.ledger.read().select(unix_micros("taken_at")).collect()
        return sorted({from_micros(micros) for (micros,) in rows})

    def rebuild(self, snapshots: DataFrame) -> int:
        """Rebuild the history from a complete snapshot archive in one pass."""
        write_metrics = self.table.overwrite(
            _with_version_period(versions.build_history(snapshots, self.tracking))
        )
        self.ledger.overwrite(self._times_of(snapshots))
        return write_metrics["rows"]

    def merge(self, snapshot: DataFrame, as_of: datetime) -> SnapshotCounts:
        """Merge one full snapshot of the source: close changed versions and insert new ones.

        A snapshot older than one already merged is rejected; use ``backfill`` instead.
        """
        return self._merge(snapshot, as_of, self.merged_times())

    def merge_pending(self, snapshots: DataFrame) -> dict[datetime, SnapshotCounts]:
        """Merge an archive's unprocessed snapshots and return counts for the in-order ones.

        Late-arriving snapshots are backfilled, which requires every merged snapshot in the archive.
        """
        time_col = self.tracking.time
        archived_times, merged_times = (
            list_snapshot_times(snapshots, time_col),
            self.merged_times(),
        )
        late_times = sorted(
            as_of
            for as_of in {*archived_times} - {*merged_times}
            if merged_times and as_of < merged_times[-1]
        )
        if late_times:
            if not set(merged_times) <= set(archived_times):
                raise LateSnapshotError(
                    f"Backfilling {late_times[0]} needs every merged snapshot."
                )
            is_late, is_merged = (
                col(time_col).isin([*map(instant, times)])
                for times in (late_times, merged_times)
            )
            self.backfill(snapshots.where(is_late), snapshots.where(is_merged))
            merged_times = sorted(merged_times + late_times)
        counts = {}
        for as_of in sorted(set(archived_times) - set(merged_times)):
            counts[as_of] = self._merge(
                snapshot_at(snapshots, time_col, as_of), as_of, merged_times
            )
            merged_times.append(as_of)
        return counts

    def backfill(self, late_rows: DataFrame, archive: DataFrame) -> DataFrame:
        """Backfill late-arriving snapshot rows and return the applied ``diff_rows`` changes.

        The ``archive`` of merged snapshots is needed because a late change can make a later,
        unchanged row the start of a version. Only keys whose history conflicts with the late rows
        are rebuilt, and only partitions with changed versions are rewritten.
        """
        key = self.tracking.key
        history_df = self.table.read()
        affected_keys = materialize_distinct_keys(
            self._contradicting(late_rows, history_df), key
        )
        affected_snapshots = semi_join(
            archive.unionByName(late_rows), affected_keys, match_nulls=True
        )
        existing_df = checkpoint(semi_join(history_df, affected_keys, match_nulls=True))
        rebuilt_df = checkpoint(
            _with_version_period(
                versions.build_history(affected_snapshots, self.tracking)
            )
        )
        old_partition, new_partition = map(self.table.partition_name, ("old", "new"))
        changes, metrics = checkpoint_with_metrics(
            diff_rows(existing_df, rebuilt_df, key, START_COLUMN),
            versions="count(*)",
            periods=f"array_union(collect_set({old_partition}), collect_set({new_partition}))",
        )
        new_rows = changes.where("new IS NOT NULL").select("new.*")
        changed_keys = KeySet(changes.select(key, START_COLUMN))
        PartitionRewrite(
            self.table, metrics["periods"], (), changed_keys, new_rows
        ).apply()
        self.verify()
        self.ledger.append(self._times_of(late_rows))
        log.info("Backfill changed %d versions", metrics["versions"])
        return changes

    def verify(self) -> None:
        """Raise unless each key has one current version and no gaps or overlaps in its history."""
        invalid_count = versions.find_invalid_versions(
            self.read(), self.tracking.key
        ).count()
        if invalid_count:
            raise RuntimeError(
                f"{invalid_count} versions in {self.table.path} are out of sequence."
            )

    def _merge(
        self, snapshot: DataFrame, as_of: datetime, merged_times: list[datetime]
    ) -> SnapshotCounts:
        if merged_times and as_of < merged_times[-1]:
            raise LateSnapshotError(
                f"The snapshot of {as_of} is out of order; backfill it."
            )
        ledger_entry = create_small_df(
            self.table.spark, [{"taken_at": as_of}], self.ledger.schema
        )
        if self.table.exists():
            counts = self._merge_into_stored(snapshot, as_of, merged_times)
            if as_of not in merged_times:
                self.ledger.append(ledger_entry)
        else:
            initial_history = _with_version_period(
                versions.build_initial_history(snapshot, self.tracking, as_of)
            )
            self.ledger.overwrite(ledger_entry)
            write_metrics = self.table.replace_named(
                initial_history, [f"version_period={_CURRENT_PARTITION}"]
            )
            counts = SnapshotCounts(new=write_metrics["rows"])
        log.info(
            "Merged the snapshot of %s: %s, %d inserted", as_of, counts, counts.inserted
        )
        return counts

    def _merge_into_stored(
        self, snapshot: DataFrame, as_of: datetime, merged_times: list[datetime]
    ) -> SnapshotCounts:
        key = self.tracking.key
        prev_start_sql = f"unix_micros(predecessor.{START_COLUMN})"
        current_df = (
            self.table.read()
            .where(f"version_period = '{_CURRENT_PARTITION}'")
            .drop("version_period")
        )
        self._undo_unfinished(current_df, merged_times)
        changes, metrics = checkpoint_with_metrics(
            versions.detect_changes(snapshot, current_df, self.tracking),
            keeping="change_type != 'unchanged'",
            new="count_if(change_type = 'new')",
            changed="count_if(change_type = 'changed')",
            unchanged="count_if(change_type = 'unchanged')",
            latest_closed=f"max(IF(change_type = 'changed', {prev_start_sql}, NULL))",
            size=key_bytes_sql(key, where="change_type = 'changed'"),
        )
        counts = SnapshotCounts(
            metrics["new"], metrics["changed"], metrics["unchanged"]
        )
        if counts.changed and (
            as_of in merged_times or metrics["latest_closed"] >= to_micros(as_of)
        ):
            raise LateSnapshotError(
                f"The snapshot of {as_of} contradicts one that is no older."
            )
        changed_keys = changes.where("change_type = 'changed'").select(key)
        changed_keys = broadcast_if_small(changed_keys, metrics["size"])
        closed_df, current_df = versions.apply_changes(
            current_df, changes, changed_keys, as_of
        )
        # Write closed versions first so that a failure between the two writes loses no history.
        if counts.changed:
            self.table.replace_named(_with_version_period(closed_df), ())
        if counts.inserted:
            self.table.replace_named(_with_version_period(current_df), ())
        return counts

    def _undo_unfinished(
        self, current_df: DataFrame, merged_times: list[datetime]
    ) -> None:
        """Roll back closed versions left by a merge that failed before writing their successors."""
        for partition in self.table.partitions(
            {"version_period": [f"{_CLOSED_PARTITION_PREFIX}*"]}
        ):
            closed_at = from_micros(
                int(partition.partition(_CLOSED_PARTITION_PREFIX)[2])
            )
            if closed_at in merged_times:
                continue
            if current_df.where(col(START_COLUMN) >= instant(closed_at)).isEmpty():
                self.table.replace_named(
                    _with_version_period(current_df.limit(0)), [partition]
                )

    def _times_of(self, snapshots: DataFrame) -> DataFrame:
        return (
            snapshots.select(col(self.tracking.time).alias("taken_at"))
            .dropna()
            .distinct()
        )

    def _contradicting(self, late_rows: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return late rows that differ from their as-of version or predate all stored versions."""
        key = self.tracking.key
        tracked_cols = self.tracking.tracked
        time_col = self.tracking.time
        version = col("version")
        expected = struct(*(version[column].alias(column) for column in tracked_cols))
        is_match = (version[START_COLUMN] <= col(time_col)) & expected.eqNullSafe(
            struct(*tracked_cols)
        )
        observed_df = late_rows.select(key, time_col, *tracked_cols).distinct()
        joined_df = versions.join_as_of(observed_df, history_df, key, time_col)
        return joined_df.where(~is_match.eqNullSafe(True))


def list_snapshot_times(snapshots: DataFrame, time_col: str) -> list[datetime]:
    """Return the distinct snapshot timestamps in an archive, oldest first."""
    times_df = snapshots.select(unix_micros(time_col)).dropna().distinct()
    return sorted(from_micros(micros) for (micros,) in times_df.collect())


def snapshot_at(snapshots: DataFrame, time_col: str, as_of: datetime) -> DataFrame:
    """Return the snapshot taken at ``as_of``, without the snapshot timestamp column."""
    return snapshots.where(col(time_col) == instant(as_of)).drop(time_col)


def _with_version_period(history_df: DataFrame) -> DataFrame:
    period_sql = f"coalesce('{_CLOSED_PARTITION_PREFIX}' || unix_micros({END_COLUMN}), '{_CURRENT_PARTITION}')"
    return history_df.withColumn("version_period", expr(period_sql))
