"""Point-of-sale events: claim decisions sent to pharmacies as JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_seconds

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.functions.parsing import parse_iso_time
from claimsflow.operators.dedupe import first_per_key
from claimsflow.operators.json_objects import with_json_object
from claimsflow.schemas import EVENTS, text_schema

ARRIVAL_ORDER = ("enqueued_at", "message_id")


def parse_bodies(df: DataFrame, column: str = "body") -> DataFrame:
    """Add the six event fields and ``is_event``, which is true if the body is a JSON object."""
    parsed = with_json_object(df, column, text_schema(*EVENTS.names), "_event")
    return (
        parsed.selectExpr("*", "_event.*", "_event IS NOT NULL AS is_event")
        .withColumn("event_timestamp", parse_iso_time("event_timestamp"))
        .drop("_event")
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each well-formed message into a typed event. Supports batch and streaming input."""
    return parse_bodies(messages).where("is_event").drop("body", "is_event")


def keep_first_arrivals(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, keeping the earliest arrival and dropping null IDs."""
    return first_per_key(
        events.where("event_id IS NOT NULL"), ["event_id"], ARRIVAL_ORDER
    )


def filter_decisions(events: DataFrame) -> DataFrame:
    """Return the approval and rejection events that have a fill ID and a timestamp."""
    return events.where(
        "fill_id IS NOT NULL AND event_timestamp IS NOT NULL AND status IN ('APPROVED', 'REJECTED')"
    )


def latest_decisions(decisions: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each claim's latest status by event time, attempt counts and first rejection time."""
    return decisions.groupBy("fill_id").agg(
        *aliased_exprs(
            status="max(struct(event_timestamp, message_id, status)).status",
            decided_at="max(event_timestamp)",
            attempts="count(*)",
            rejections="count_if(status = 'REJECTED')",
            first_rejected_at="min(IF(status = 'REJECTED', event_timestamp, NULL))",
            **extra_aggs,
        )
    )


def claim_status(decisions: DataFrame) -> DataFrame:
    """Return ``latest_decisions`` with the seconds from the first rejection to the next approval.

    Uses a single aggregation so it can run as a stateful streaming query. A late-arriving rejection
    can change which approval comes next, so the state holds all of a claim's distinct approval
    times in epoch seconds.
    """
    approval_times_sql = (
        "collect_set(IF(status = 'APPROVED', unix_seconds(event_timestamp), NULL))"
    )
    delays_sql = (
        "transform(approved, second -> second - unix_seconds(first_rejected_at))"
    )
    return (
        latest_decisions(decisions, approved=approval_times_sql)
        .withColumn(
            "seconds_to_approval",
            expr(f"array_min(filter({delays_sql}, wait -> wait >= 0))"),
        )
        .drop("approved", "first_rejected_at")
    )


def claim_arrivals(raw: DataFrame) -> DataFrame:
    """Return ``fill_id`` and ``ingested_second`` (epoch seconds) for raw rows that have both."""
    epoch_seconds = unix_seconds(parse_iso_time("_ingested_at"))
    arrivals = raw.select("fill_id", epoch_seconds.alias("ingested_second"))
    return arrivals.where("fill_id IS NOT NULL AND ingested_second IS NOT NULL")


def with_answered(
    approvals: DataFrame, arrivals: DataFrame, window_seconds: int
) -> DataFrame:
    """Add ``is_answered``: whether the claim arrived within ``window_seconds`` after the approval.

    Both bounds are inclusive. Time is split into buckets of ``window_seconds``, so each window
    spans two adjacent buckets. Only the last arrival in the first bucket and the first arrival in
    the second matter, however many rows the claim has. These are grouped with the claim's approvals
    from the first bucket in a single aggregation, which a streaming query keeps as state and
    re-emits whenever either input updates it.
    """
    bucketed_approvals = approvals.selectExpr(
        "fill_id",
        f"floor(unix_seconds(event_timestamp) / {window_seconds}) AS slot",
        "struct(*) AS approval",
    )
    bucketed_arrivals = arrivals.selectExpr(
        "*", "explode(array(0, 1)) AS slots_back"
    ).selectExpr("*", f"floor(ingested_second / {window_seconds}) - slots_back AS slot")
    approved_at_sql = "unix_seconds(approval.event_timestamp)"
    is_answered_sql = f"(last_here >= {approved_at_sql} OR first_after <= {approved_at_sql} + {window_seconds}) IS TRUE"
    return (
        bucketed_approvals.unionByName(bucketed_arrivals, allowMissingColumns=True)
        .groupBy("fill_id", "slot")
        .agg(
            *aliased_exprs(
                approvals="collect_list(approval)",
                last_here="max(IF(slots_back = 0, ingested_second, NULL))",
                first_after="min(IF(slots_back = 1, ingested_second, NULL))",
            )
        )
        .selectExpr("last_here", "first_after", "explode(approvals) AS approval")
        .selectExpr("approval.*", f"{is_answered_sql} AS is_answered")
    )
