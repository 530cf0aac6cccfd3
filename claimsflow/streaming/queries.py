"""Streaming jobs that process all available data in a source directory and then stop.

Each function writes its tables and checkpoints to a new lakehouse under the session's shared
directory, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from claimsflow.lakehouse import Lakehouse
from claimsflow.sources.folder import SourceFolder
from claimsflow.streaming import decisions, event_tables, rejections


def stream_events_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze event table: every feed message that is a JSON object."""
    lake = Lakehouse.scratch(spark)
    event_tables.land_events(lake, _messages(spark, data_dir)).awaitTermination()
    return event_tables.bronze_events(lake).read_or_empty()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver event table: the first arrival of each event."""
    lake = Lakehouse.scratch(spark)
    event_tables.dedupe_events(lake, _messages(spark, data_dir)).awaitTermination()
    return event_tables.SILVER_EVENTS.read(lake)


def stream_dedupe_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events deduplicated with a 24-hour event-time watermark."""
    lake = Lakehouse.scratch(spark)
    messages = _messages(spark, data_dir)
    event_tables.dedupe_recent_events(
        lake, messages, delay="24 hours"
    ).awaitTermination()
    return event_tables.RECENT_EVENTS.read(lake)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of malformed, untimed, late and on-time messages."""
    lake = Lakehouse.scratch(spark)
    event_tables.watch_feed(lake, _messages(spark, data_dir)).awaitTermination()
    return event_tables.FEED_HEALTH.read(lake)


def stream_pharmacy_daily_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection count and rate per pharmacy and day."""
    lake = Lakehouse.scratch(spark)
    rejections.track_pharmacy_days(lake, _messages(spark, data_dir)).awaitTermination()
    return rejections.DAILY_REJECTS.read(lake)


def stream_state_reject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejections per state over a seven-day sliding window."""
    lake = Lakehouse.scratch(spark)
    pharmacies = SourceFolder(spark, data_dir).table("pharmacies")
    rejections.track_state_windows(
        lake, _messages(spark, data_dir), pharmacies
    ).awaitTermination()
    return rejections.STATE_WINDOWS.read(lake)


def stream_claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's current decision, attempts and time from rejection to approval."""
    lake = Lakehouse.scratch(spark)
    decisions.track_claim_status(lake, _messages(spark, data_dir)).awaitTermination()
    return decisions.CLAIM_STATUS.read(lake)


def stream_unclaimed_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals with no matching claim in the following 26 hours."""
    lake = Lakehouse.scratch(spark)
    claims = SourceFolder(spark, data_dir).stream("fills_raw")
    decisions.track_unclaimed_approvals(
        lake, _messages(spark, data_dir), claims
    ).awaitTermination()
    return decisions.UNCLAIMED_APPROVALS.read(lake)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceFolder(spark, data_dir).stream("pos_messages")
