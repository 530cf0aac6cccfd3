"""Streaming output is consistent across micro-batch boundaries, restarts and batch replays."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimsflow.audits.loads import audit_claim_dispositions
from claimsflow.definitions import definition
from claimsflow.plans import events
from claimsflow.schemas import DRUGS, EVENTS, SOURCE_TABLES
from claimsflow.sources.folder import SourceFolder
from claimsflow.sources.landing import LandingFolder
from claimsflow.sources.rewrite import PartitionRewrite
from claimsflow.streaming import (
    alerts,
    claim_files,
    decisions,
    event_tables,
    rejections,
)
from claimsflow.streaming.queries import stream_dedupe_bounded_state
from claimsflow.streaming.sinks import AppendSink, UpsertSink, RunningTotalsSink
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    DRUG_ROWS,
    claim,
    list_parquet_files,
    make_message,
    make_df,
    utc,
    write_drop,
    write_parquet,
    write_sources,
)
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.faults import stopping_at
from tests.workload import workload

LATER_TIMESTAMP = "2025-04-01T00:00:00"


@dataclass
class FileStreamSource:
    """A source table to which the test adds files while streams read it."""

    spark: SparkSession
    folder: Path
    name: str
    files: int = 0

    def send(self, *rows: dict) -> None:
        self.files += 1
        path = self.folder / f"{self.name}.parquet" / f"{self.files}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        write_parquet(path.with_name("_arriving"), rows, SOURCE_TABLES[self.name])
        path.with_name("_arriving").rename(path)

    def stream(self) -> DataFrame:
        return SourceFolder(self.spark, str(self.folder)).stream(self.name)


@pytest.fixture
def messages(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "pos_messages")


@pytest.fixture
def claims(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "fills_raw")


@pytest.fixture(scope="module")
def halves():
    rows = generate_edge_case_tables(seed=1)["pos_messages"]
    rows.sort(key=lambda row: (row["enqueued_at"], row["message_id"]))
    return rows[:200], rows[200:]


EVENT_JOBS = {
    "stream_dedupe_events": (event_tables.dedupe_events, event_tables.SILVER_EVENTS),
    "stream_feed_health": (event_tables.watch_feed, event_tables.FEED_HEALTH),
    "stream_pharmacy_daily_rejects": (
        rejections.track_pharmacy_days,
        rejections.DAILY_REJECTS,
    ),
    "stream_state_reject_windows": (
        rejections.track_state_windows,
        rejections.STATE_WINDOWS,
    ),
    "stream_claim_status": (decisions.track_claim_status, decisions.CLAIM_STATUS),
}


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_batch_replay_is_idempotent(spark, lake, messages, halves, awkward_dir, name):
    job, sink = EVENT_JOBS[name]
    if job is rejections.track_state_windows:
        job = partial(
            job, pharmacies=SourceFolder(spark, awkward_dir).table("pharmacies")
        )
    messages.send(*halves[0])
    job(lake, messages.stream()).awaitTermination()
    messages.send(*halves[1])
    with stopping_at(
        type(sink), "upsert" if isinstance(sink, UpsertSink) else "add", after_it=True
    ):
        job(lake, messages.stream()).awaitTermination()
    job(lake, messages.stream()).awaitTermination()
    assert_same_rows(sink.read(lake), run_sql(definition(name), awkward_dir))


def test_bronze_ingestion_is_exactly_once_across_restarts(
    lake, messages, halves, awkward_dir
):
    for rows in (*halves, []):
        messages.send(*rows)
        event_tables.land_events(lake, messages.stream()).awaitTermination()
    expected = run_sql(definition("stream_events_to_bronze"), awkward_dir)
    assert_same_rows(event_tables.bronze_events(lake).read(), expected)


def test_running_stream_processes_new_messages(lake, messages):
    messages.send(make_message(1))
    query = event_tables.dedupe_events(
        lake, messages.stream(), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        messages.send(
            make_message(2, event_id="E1", status="REJECTED"), make_message(3)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    deduped_df = event_tables.SILVER_EVENTS.read(lake).select("message_id", "status")
    assert collect_sorted_tuples(deduped_df) == [(1, "APPROVED"), (3, "APPROVED")]


def test_running_totals_recover_from_partial_batch_write(spark, lake):
    sink = rejections.STATE_WINDOWS
    columns = "state string, window_start timestamp, event_count long, rejected long, month_key int"
    rows = [
        (None, utc("2025-01-01"), 2, 1, 202501),
        (None, utc("2025-02-01"), 4, 1, 202502),
    ]
    totals_df = make_df(spark, columns, rows)
    sink.add(lake, totals_df, 0)
    sink.add(lake, totals_df.where("month_key = 202501"), 1)
    sink.add(lake, totals_df, 1)
    assert collect_sorted_tuples(
        sink.read(lake).select("event_count", "reject_rate")
    ) == [(4, 0.5), (8, 0.25)]


def test_bounded_deduplication_evicts_old_state_and_keeps_on_time_events(
    lake, messages
):
    def run_batch(*batch):
        messages.send(
            *(
                make_message(0, event_id=event_id, event_timestamp=ts)
                for event_id, ts in batch
            )
        )
        query = event_tables.dedupe_recent_events(lake, messages.stream(), "24 hours")
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    old = ("old", "2025-07-01T00:00:00")
    new = ("new", "2025-07-10T00:00:00")
    assert run_batch(old, old, new) == 1
    assert (
        run_batch(
            old,
            new,
            ("punctual", "2025-07-09T00:00:01"),
            ("late", "2025-07-05T00:00:00"),
        )
        == 2
    )
    assert run_batch(("newest", "2025-08-01T00:00:00")) == 1
    deduped_df = event_tables.RECENT_EVENTS.read(lake).select("event_id")
    assert collect_sorted_tuples(deduped_df) == [
        ("new",),
        ("newest",),
        ("old",),
        ("punctual",),
    ]


def test_bounded_deduplication_keeps_one_source_row_per_id_and_timestamp(
    spark, data_dir
):
    source_rows = collect_sorted_tuples(
        run_sql(definition("stream_events_to_bronze"), data_dir).select(EVENTS.names)
    )
    valid_rows = {
        event for event in source_rows if event[0] is not None and event[-1] is not None
    }
    deduped_rows = collect_sorted_tuples(stream_dedupe_bounded_state(spark, data_dir))
    assert set(deduped_rows) <= valid_rows
    assert sorted((e[0], e[-1]) for e in deduped_rows) == sorted(
        {(e[0], e[-1]) for e in valid_rows}
    )


def test_late_and_invalid_messages_are_quarantined_with_raw_body(lake, messages):
    input_messages = [
        make_message(0, event_timestamp="2025-07-19T00:00:00"),
        make_message(1, event_timestamp="2025-07-18T23:59:59"),
        make_message(2, event_timestamp="noon"),
        make_message(3) | {"body": "keep-alive"},
    ]
    messages.send(*input_messages)
    event_tables.watch_feed(lake, messages.stream()).awaitTermination()
    assert collect_sorted_tuples(
        event_tables.QUARANTINED_MESSAGES.read(lake).drop("enqueued_at")
    ) == [
        (message_id, input_messages[message_id]["body"], reason)
        for message_id, reason in enumerate(["late", "untimed", "malformed"], start=1)
    ]


def test_approvals_match_claims_regardless_of_arrival_order(lake, messages, claims):
    def run_stream():
        streams = messages.stream(), claims.stream()
        decisions.track_unclaimed_approvals(lake, *streams).awaitTermination()
        unclaimed_df = decisions.UNCLAIMED_APPROVALS.read(lake)
        return [
            fill_id
            for (fill_id,) in collect_sorted_tuples(unclaimed_df.select("fill_id"))
        ]

    pending_ids = ["at the limit", "too early", "too late"]
    messages.send(
        *(make_message(i, fill_id=fill_id) for i, fill_id in enumerate(pending_ids))
    )
    claims.send(claim("filed first", _ingested_at="2025-07-19T12:00:00"))
    assert run_stream() == pending_ids

    messages.send(
        make_message(8, fill_id="filed first"), make_message(9, fill_id="never")
    )
    claims.send(
        claim("at the limit", _ingested_at="2025-07-20T14:00:00"),
        claim("too late", _ingested_at="2025-07-20T14:00:01"),
        claim("too early", _ingested_at="2025-07-19T11:59:59"),
    )
    with stopping_at(UpsertSink, "upsert", after_it=True):
        run_stream()
    assert run_stream() == ["never", "too early", "too late"]


def test_drops_load_exactly_once_regardless_of_file_age(
    spark, mergeable_lake, lookups, tmp_path
):
    lake = mergeable_lake
    folder = tmp_path / "landing"

    def run_stream():
        stream = LandingFolder(spark, str(folder)).stream()
        claim_files.load_fill_drops(lake, stream, *lookups).awaitTermination()

    correction = claim("F1", days_supply="-7", _ingested_at=LATER_TIMESTAMP)
    write_drop(folder / "new" / "1.csv", "2025-06-01", [correction])
    run_stream()
    write_drop(
        folder / "old.csv", "2001-01-01", [claim("F1"), claim("F2", prescriber_id=None)]
    )
    with stopping_at(claim_files, "plan_merge"):
        run_stream()
    run_stream()
    report = audit_claim_dispositions(
        lake.bronze_fills.read(), lake.silver_fills.read()
    )
    assert collect_sorted_tuples(
        report.select("fill_id", "disposition", "days_supply", "bronze_rows")
    ) == [
        ("F1", "clean", 7, 2),
        ("F2", "null_key", 30, 1),
    ]


@pytest.mark.parametrize(
    "last_step", [(RunningTotalsSink, "add"), (PartitionRewrite, "apply")]
)
def test_corrections_retract_superseded_claims(
    mergeable_lake, claims, lookups, last_step
):
    def run_stream():
        query = claim_files.track_class_measures(
            mergeable_lake, claims.stream(), *lookups
        )
        query.awaitTermination()
        return collect_sorted_tuples(claim_files.CLASS_MEASURES.read(mergeable_lake))

    claims.send(claim("moves"), claim("falls", ndc="opioid"))
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    assert run_stream() == [
        ("Opioid", march, 1, 10, 1, 0.0),
        ("Statin", march, 1, 10, 0, 1.0),
    ]

    claims.send(
        claim(
            "moves",
            fill_date="2025-04-02",
            plan_paid_amount="n/a",
            _ingested_at=LATER_TIMESTAMP,
        ),
        claim("falls", prescriber_id="DR9", _ingested_at=LATER_TIMESTAMP),
    )
    with stopping_at(*last_step, after_it=True):
        run_stream()
    assert run_stream() == [("Statin", april, 1, None, 0, 1.0)]


def test_alert_is_raised_once_with_point_in_time_counts(
    lake, claims, lookups, tmp_path
):
    drop_rows = [
        {"drop_name": month, "arrived_at": utc(f"2025-0{month}-01")} for month in "123"
    ]
    source_dir = write_sources(tmp_path / "listing", fill_drops=drop_rows)
    drops = SourceFolder(lake.spark, source_dir).table("fill_drops")

    def process_drop(drop_name, *rows):
        claims.send(
            *(claim("F", ndc="opioid", drop_name=drop_name) | row for row in rows)
        )
        alerts.record_provider_observations(
            lake, claims.stream(), drops, *lookups
        ).awaitTermination()
        alerts.raise_opioid_alerts(lake).awaitTermination()
        return collect_sorted_tuples(alerts.OPIOID_ALERTS.read(lake))

    non_alerting_rows = [{"prescriber_id": "DR9"}, {"pharmacy_id": ""}]
    non_alerting_rows.append({"ndc": "statin", "pharmacy_id": "PH5"})
    assert (
        process_drop(
            "1", {}, *non_alerting_rows, {"pharmacy_id": "PH6", "drop_name": "unlisted"}
        )
        == []
    )
    february = datetime(2025, 2, 1)
    assert process_drop("2", {"pharmacy_id": "PH2"}) == [("P1", february, 1, 2)]
    late_arriving_row = {"prescriber_id": "DR2", "drop_name": "2"}
    assert process_drop("3", late_arriving_row, {"pharmacy_id": "PH3"}) == [
        ("P1", february, 2, 2)
    ]


def test_measures_reflect_drug_reclassification(
    mergeable_lake, claims, lookups, tmp_path
):
    drugs = replace(lookups[0], path=str(tmp_path / "drugs.parquet"))
    for fill_id, drug_class in [("F1", "Statin"), ("F2", "Lipid"), ("F3", "Lipid")]:
        write_parquet(
            Path(drugs.path), [DRUG_ROWS[0] | {"drug_class": drug_class}], DRUGS
        )
        claims.send(claim(fill_id))
        query = claim_files.track_class_measures(
            mergeable_lake, claims.stream(), drugs, lookups[1]
        )
        query.awaitTermination()
    measures_df = claim_files.CLASS_MEASURES.read(mergeable_lake)
    assert collect_sorted_tuples(measures_df) == [
        ("Lipid", date(2025, 3, 1), 3, 30, 0, 1.0)
    ]


def test_append_sink_compacts_completed_spans_without_data_loss(spark, lake):
    sink = AppendSink("silver", "numbers", spark.range(0).schema, batches_per_span=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        sink.add(lake, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted_tuples(sink.read(lake)) == [(i,) for i in range(5)]
    assert len(list_parquet_files(f"{sink.table(lake).path}/span=0")) == 1


def test_upsert_sink_reads_latest_rows_between_compactions(spark, lake):
    columns = "key string, n int, time timestamp"
    sink = UpsertSink(
        "gold", "keyed", make_df(spark, columns, []).schema, "key", "time", 3
    )
    latest_by_key = {}
    for batch_id, (key, n) in enumerate(zip("ababcacd", [1, 2, 3, -1, 5, -1, 7, 8])):
        batch_df = make_df(spark, columns, [(key, n, utc(f"2025-0{abs(n)}-01"))])
        sink.upsert(lake, batch_df, batch_id, delete_if="n < 0")
        latest_by_key[key] = n
        expected = sorted((key, n) for key, n in latest_by_key.items() if n > 0)
        assert collect_sorted_tuples(sink.read(lake).drop("time")) == expected
        if batch_id % 3 == 0:
            assert (
                collect_sorted_tuples(sink.table(lake).read().select("key", "n"))
                == expected
            )


def test_rows_read_per_batch_stay_constant_as_history_grows(spark, lake, messages):
    def send_batch(batch_id):
        new_messages = [
            make_message(100 * batch_id + n, fill_id=f"F{batch_id}-{n}")
            for n in range(30)
        ]
        late_event = {
            "status": "REJECTED",
            "event_timestamp": f"2025-06-{30 - batch_id:02}T00:00:00",
        }
        messages.send(
            *new_messages,
            make_message(
                100 * batch_id + 99, fill_id=f"F{batch_id // 2}-0", **late_event
            ),
        )

    send_batch(0)
    query = decisions.track_claim_status(lake, messages.stream(), "50 milliseconds")
    rows_read = []
    try:
        query.processAllAvailable()
        for batch_id in range(1, 21):
            with workload(spark) as metrics:
                send_batch(batch_id)
                query.processAllAvailable()
            rows_read.append(metrics.rows_read)
    finally:
        query.stop()
    assert rows_read == [31] * 20

    messages_df = SourceFolder(spark, str(messages.folder)).read("pos_messages")
    expected_df = events.claim_status(
        events.filter_decisions(events.parse_events(messages_df))
    )
    assert_same_rows(decisions.CLAIM_STATUS.read(lake), expected_df)
