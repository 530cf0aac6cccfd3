from datetime import datetime

import pytest
from pyspark.sql.functions import col

from claimsflow.functions.dates import instant
from claimsflow.jobs.history import Scd2Table, LateSnapshotError, SnapshotCounts
from claimsflow.operators import history as versions
from claimsflow.operators.history import END_COLUMN, START_COLUMN, ScdConfig
from claimsflow.plans.patients import PATIENT_SCD_CONFIG
from claimsflow.session import checkpoint_with_metrics
from claimsflow.sources.folder import SourceFolder
from claimsflow.sources.table import Table
from tests.awkward_data import SNAPSHOTS
from tests.builders import list_parquet_files, make_df, utc
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.faults import stopping_at

SCD_CONFIG = ScdConfig(key="member", tracked=("plan", "state"))
JANUARY, FEBRUARY, MARCH = (utc(f"2025-0{month}-01") for month in (1, 2, 3))


@pytest.fixture
def history(lake):
    return Scd2Table(lake, "members", SCD_CONFIG)


def make_members_df(spark, *rows):
    return make_df(spark, "member string, plan string, state string, name string", rows)


def test_classifies_changes_by_tracked_columns(spark):
    before = make_members_df(
        spark, ("a", "A", "OH"), ("b", "A", "OH", "Old"), ("c", "X", None)
    )
    existing_members = ("a", "B", "OH"), ("b", "A", "OH", "New"), ("c", None, "X")
    after = make_members_df(spark, *existing_members, ("d",), ("d",))
    current = versions.build_initial_history(before, SCD_CONFIG, JANUARY)
    change_types = versions.detect_changes(after, current, SCD_CONFIG).select(
        "member", "change_type"
    )
    assert collect_sorted_tuples(change_types) == [
        ("a", "changed"),
        ("b", "unchanged"),
        ("c", "changed"),
        ("d", "new"),
    ]

    all_new = versions.detect_changes(after, current.limit(0), SCD_CONFIG)
    assert collect_sorted_tuples(all_new.groupBy("change_type").count()) == [("new", 4)]


def test_derives_closed_versions_from_checkpointed_changes_only(spark):
    before = make_members_df(spark, ("a", "A", "OH", "Old"), ("b", "A"), (None, None))
    after = make_members_df(
        spark, ("a", "B", "OH", "New"), ("b", "A"), (None, "A"), ("c", "A")
    )
    current = versions.build_initial_history(before, SCD_CONFIG, JANUARY)
    changes, metrics = checkpoint_with_metrics(
        versions.detect_changes(after, current, SCD_CONFIG),
        keeping="change_type != 'unchanged'",
        keys="count(*)",
    )
    assert (metrics["keys"], changes.count()) == (4, 3)

    closed_versions, _ = versions.apply_changes(
        current.limit(0), changes, after.select("member"), MARCH
    )
    assert set(
        collect_sorted_tuples(
            closed_versions.select("member", "plan", "name", END_COLUMN)
        )
    ) == {
        ("a", "A", "Old", datetime(2025, 3, 1)),
        (None, None, None, datetime(2025, 3, 1)),
    }


def test_versions_have_contiguous_validity_intervals(spark, history):
    counts = [
        history.merge(
            make_members_df(spark, ("a", "A"), ("b", "A", None, "Old"), ("gone", "A")),
            JANUARY,
        ),
        history.merge(
            make_members_df(spark, ("a", "B"), ("b", "A", None, "New"), ("c", "A")),
            FEBRUARY,
        ),
        history.merge(make_members_df(spark, ("a", "A")), MARCH),
    ]
    assert counts == [
        SnapshotCounts(3, 0, 0),
        SnapshotCounts(1, 1, 1),
        SnapshotCounts(0, 1, 0),
    ]
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    assert collect_sorted_tuples(
        history.read().select(
            "member", START_COLUMN, END_COLUMN, "plan", "name", "is_current"
        )
    ) == [
        ("a", january, february, "A", None, False),
        ("a", february, march, "B", None, False),
        ("a", march, None, "A", None, True),
        ("b", january, None, "A", "Old", True),
        ("c", february, None, "A", None, True),
        ("gone", january, None, "A", None, True),
    ]


@pytest.mark.parametrize("after_it", [False, True])
def test_retry_after_failure_leaves_one_current_version(spark, history, after_it):
    history.merge(make_members_df(spark, ("a", "A")), JANUARY)
    with stopping_at(Table, "replace_named", after_it):
        history.merge(make_members_df(spark, ("a", "B")), FEBRUARY)
    history.merge(make_members_df(spark, ("a", "B")), FEBRUARY)
    assert collect_sorted_tuples(history.read().select("plan", "is_current")) == [
        ("A", False),
        ("B", True),
    ]


@pytest.mark.parametrize("step, plans", [("replace_named", "AC"), ("append", "ABC")])
def test_merges_newer_snapshot_after_interrupted_merge(spark, history, step, plans):
    history.merge(make_members_df(spark, ("a", "A")), JANUARY)
    with stopping_at(Table, step, after_it=step == "replace_named"):
        history.merge(make_members_df(spark, ("a", "B")), FEBRUARY)
    history.merge(make_members_df(spark, ("a", "C")), MARCH)
    history.verify()
    assert collect_sorted_tuples(history.read().select("plan")) == [
        (plan,) for plan in plans
    ]


def test_merge_does_not_rewrite_closed_version_files(spark, history):
    history.merge(make_members_df(spark, ("a", "A"), ("b", "A")), JANUARY)
    history.merge(make_members_df(spark, ("a", "B")), FEBRUARY)
    closed_version_files = list_parquet_files(history.table.path) - list_parquet_files(
        f"{history.table.path}/version_period=current"
    )
    history.merge(make_members_df(spark, ("a", "C"), ("b", "B")), MARCH)
    assert closed_version_files and closed_version_files < list_parquet_files(
        history.table.path
    )


@pytest.mark.parametrize("plans", ["ABA", "ABC", "ABB"])
def test_late_snapshot_is_rejected_unless_backfilled_from_full_archive(
    spark, history, plans
):
    rows = [
        ("a", plan, None, snapshot_at)
        for plan, snapshot_at in zip(plans, (JANUARY, FEBRUARY, MARCH))
    ]
    schema = "member string, plan string, state string, snapshot_at timestamp"
    history.merge_pending(make_df(spark, schema, rows[::2]))
    with pytest.raises(LateSnapshotError):
        history.merge(make_df(spark, schema, rows[1:2]).drop("snapshot_at"), FEBRUARY)
    with pytest.raises(LateSnapshotError):
        history.merge_pending(make_df(spark, schema, rows[:2]))

    archive = make_df(spark, schema, rows)
    history.merge_pending(archive)
    assert_same_rows(history.read(), versions.build_history(archive, SCD_CONFIG))


def test_rejects_stale_snapshot(spark, history):
    history.merge(make_members_df(spark, ("a", "A")), FEBRUARY)
    files_before = list_parquet_files(history.table.path)
    for as_of in (JANUARY, FEBRUARY):
        with pytest.raises(LateSnapshotError):
            history.merge(make_members_df(spark, ("a", "B")), as_of)
    assert list_parquet_files(history.table.path) == files_before


@pytest.mark.parametrize("held_back", [SNAPSHOTS[0], SNAPSHOTS[2]])
def test_backfill_matches_full_rebuild(spark, lake, awkward_dir, held_back):
    snapshots = SourceFolder(spark, awkward_dir).read("patient_snapshots")
    is_late = col("snapshot_at") == instant(utc(held_back))
    late_snapshot = snapshots.where(is_late)
    archive = snapshots.where(~is_late)
    history = Scd2Table(lake, "patients", PATIENT_SCD_CONFIG)
    history.rebuild(archive)

    assert not history.backfill(late_snapshot, archive).isEmpty()
    assert_same_rows(
        history.read(), versions.build_history(snapshots, PATIENT_SCD_CONFIG)
    )
    assert history.backfill(late_snapshot, archive).isEmpty()


def test_verify_detects_multiple_current_versions(spark, history):
    history.merge(make_members_df(spark, ("a", "A")), JANUARY)
    history.verify()
    history.table.append(history.table.read().withColumn(START_COLUMN, instant(MARCH)))
    with pytest.raises(RuntimeError, match="out of sequence"):
        history.verify()


def test_as_of_join_selects_newer_version_at_boundary(spark):
    schema = "member string, plan string, state string, snapshot_at timestamp"
    snapshots = make_df(
        spark, schema, [("a", "A", None, FEBRUARY), ("a", "B", None, MARCH)]
    )
    event_rows = [
        ("a", event_time)
        for event_time in (JANUARY, utc("2025-02-28T23:59:59"), MARCH, None)
    ]
    event_rows.append(("z", MARCH))
    events = make_df(spark, "member string, time timestamp", event_rows)
    joined_df = versions.join_as_of(
        events, versions.build_history(snapshots, SCD_CONFIG), "member", "time"
    )
    plans = [
        plan
        for *_, plan in collect_sorted_tuples(
            joined_df.select("member", "time", "version.plan")
        )
    ]
    assert plans == ["A", "A", "B", None, None]
