"""Bronze and silver ingestion of the event feed, and feed health monitoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from claimsflow.functions.dates import month_key, utc_day
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.lakehouse import Lakehouse
from claimsflow.plans.events import parse_bodies, parse_events
from claimsflow.schemas import DATE, ENVELOPE, EVENTS, LONG, MESSAGES, TEXT, schema
from claimsflow.session import checkpoint
from claimsflow.sources.table import Table
from claimsflow.streaming.dedupe import distinct_events, recent_distinct_events
from claimsflow.streaming.runner import for_each_batch, stream_writer
from claimsflow.streaming.sinks import AppendSink, RunningTotalsSink

_MESSAGE_CLASSES = ("malformed", "untimed", "late", "on_time")
_MESSAGE_COUNTS = ("messages", *_MESSAGE_CLASSES)

SILVER_EVENTS = AppendSink("silver", "pos_events", schema(EVENTS, ENVELOPE))

RECENT_EVENTS = AppendSink("silver", "pos_events_on_time", EVENTS)

QUARANTINED_MESSAGES = AppendSink(
    "silver", "pos_messages_set_aside", schema(MESSAGES, message_class=TEXT)
)

FEED_HEALTH = RunningTotalsSink(
    "gold",
    "feed_health",
    schema(
        arrival_day=DATE, **dict.fromkeys(_MESSAGE_COUNTS, LONG), max_delay_seconds=LONG
    ),
    keys=["arrival_day"],
    combine={
        **{count_col: f"sum({count_col})" for count_col in _MESSAGE_COUNTS},
        "max_delay_seconds": "max(max_delay_seconds)",
    },
)


def bronze_events(lake: Lakehouse) -> Table:
    """Return the bronze table of well-formed messages, including duplicates and late arrivals."""
    return lake.table("bronze", "pos_events", schema(ENVELOPE, EVENTS))


def land_events(
    lake: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the feed to ``bronze_events`` with exactly-once semantics."""
    writer = stream_writer(
        parse_events(messages), lake.progress_folder("bronze_events"), every
    )
    return writer.format("parquet").start(bronze_events(lake).path)


def dedupe_events(
    lake: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events into ``SILVER_EVENTS``, keeping the first arrival of each."""
    checkpoint_dir = lake.progress_folder(SILVER_EVENTS.name)
    write_batch = partial(SILVER_EVENTS.add, lake)
    return for_each_batch(distinct_events(messages), write_batch, checkpoint_dir, every)


def dedupe_recent_events(
    lake: Lakehouse, messages: DataFrame, delay: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events into ``RECENT_EVENTS``, evicting ids older than ``delay`` from state."""
    checkpoint_dir = lake.progress_folder(RECENT_EVENTS.name)
    write_batch = partial(RECENT_EVENTS.add, lake)
    return for_each_batch(
        recent_distinct_events(messages, delay), write_batch, checkpoint_dir, every
    )


def classify_messages(messages: DataFrame, late_after_hours: int) -> DataFrame:
    """Add ``message_class`` and ``delay_seconds``, and null out the body of on-time messages."""
    message_class = f"""CASE WHEN NOT is_event THEN 'malformed'
                             WHEN delay IS NULL THEN 'untimed'
                             WHEN delay > {late_after_hours * 3_600_000_000} THEN 'late'
                             ELSE 'on_time' END"""
    return (
        parse_bodies(messages)
        .withColumn(
            "delay", expr("unix_micros(enqueued_at) - unix_micros(event_timestamp)")
        )
        .withColumn("message_class", expr(message_class))
        .selectExpr(
            *ENVELOPE.names,
            "message_class",
            "IF(message_class = 'on_time', NULL, body) AS body",
            "(delay - pmod(delay, 1000000)) DIV 1000000 AS delay_seconds",
        )
    )


def watch_feed(
    lake: Lakehouse,
    messages: DataFrame,
    late_after_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily message counts by class in ``FEED_HEALTH``.

    Malformed, untimed and late messages are also written to ``QUARANTINED_MESSAGES``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        QUARANTINED_MESSAGES.add(
            lake, batch_df.where("message_class != 'on_time'"), batch_id
        )
        dated_df = batch_df.withColumns(
            {
                "arrival_day": utc_day("enqueued_at"),
                "month_key": month_key("enqueued_at"),
            }
        )
        agg_exprs = aliased_exprs(
            messages="count(*)",
            **{
                name: f"count_if(message_class = '{name}')" for name in _MESSAGE_CLASSES
            },
            max_delay_seconds="max(delay_seconds)",
        )
        FEED_HEALTH.add(
            lake, dated_df.groupBy("arrival_day", "month_key").agg(*agg_exprs), batch_id
        )

    classified_df = classify_messages(messages, late_after_hours)
    return for_each_batch(
        classified_df, write_batch, lake.progress_folder(FEED_HEALTH.name), every
    )
