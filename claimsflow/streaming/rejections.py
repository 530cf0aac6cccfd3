"""Streaming rejection rates from the event feed.

No watermark is used, because an event counts toward its event date however late it arrives. Totals
are stored in tables instead of streaming state, and a batch rewrites only the affected monthly
partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from claimsflow.functions.dates import month_key, utc_day
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.dedupe import dedupe_dimension
from claimsflow.operators.joins import lookup
from claimsflow.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from claimsflow.sources.table import Table
from claimsflow.streaming.dedupe import distinct_events
from claimsflow.streaming.runner import for_each_batch
from claimsflow.streaming.sinks import RunningTotalsSink

_COUNTS = {"event_count": "count(*)", "rejected": "count_if(status = 'REJECTED')"}
_SUMS = {"event_count": "sum(event_count)", "rejected": "sum(rejected)"}
_RATE = {"reject_rate": "rejected / event_count"}

DAILY_REJECTS = RunningTotalsSink(
    "gold",
    "pharmacy_daily_rejects",
    schema(
        pharmacy_id=TEXT,
        event_day=DATE,
        event_count=LONG,
        approved=LONG,
        rejected=LONG,
        reject_rate=DOUBLE,
    ),
    keys=["pharmacy_id", "event_day"],
    combine={**_SUMS, "approved": "sum(approved)"},
    derive=_RATE,
)

STATE_WINDOWS = RunningTotalsSink(
    "gold",
    "state_reject_windows",
    schema(
        state=TEXT,
        window_start=TIMESTAMP,
        event_count=LONG,
        rejected=LONG,
        reject_rate=DOUBLE,
    ),
    keys=["state", "window_start"],
    combine=_SUMS,
    derive=_RATE,
)


def track_pharmacy_days(
    lake: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain decision counts per pharmacy and day in ``DAILY_REJECTS``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = _filter_timestamped_events(batch_df).withColumn(
            "month_key", month_key("event_timestamp")
        )
        totals = dated_df.groupBy("pharmacy_id", "event_day", "month_key").agg(
            *aliased_exprs(**_COUNTS, approved="count_if(status = 'APPROVED')")
        )
        DAILY_REJECTS.add(lake, totals, batch_id)

    checkpoint_dir = lake.progress_folder(DAILY_REJECTS.name)
    return for_each_batch(distinct_events(messages), write_batch, checkpoint_dir, every)


def track_state_windows(
    lake: Lakehouse,
    messages: DataFrame,
    pharmacies: Table,
    window_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain decision counts per state in ``STATE_WINDOWS``, over windows that slide daily.

    Events are pre-aggregated by day, so only the daily counts are exploded into windows.
    """
    window_starts_expr = f"""explode(transform(
        sequence(0, {window_days - 1}),
        back -> timestamp_seconds((unix_date(event_day) - back) * 86400L)
    ))"""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pharmacy_states = dedupe_dimension(pharmacies.read(), "pharmacy_id").select(
            "pharmacy_id", "state"
        )
        daily_counts = (
            _filter_timestamped_events(batch_df)
            .groupBy("pharmacy_id", "event_day")
            .agg(*aliased_exprs(**_COUNTS))
        )
        totals = (
            lookup(daily_counts, pharmacy_states, "pharmacy_id")
            .withColumn("window_start", expr(window_starts_expr))
            .groupBy("state", "window_start")
            .agg(*aliased_exprs(**_SUMS))
        )
        STATE_WINDOWS.add(
            lake, totals.withColumn("month_key", month_key("window_start")), batch_id
        )

    checkpoint_dir = lake.progress_folder(STATE_WINDOWS.name)
    return for_each_batch(distinct_events(messages), write_batch, checkpoint_dir, every)


def _filter_timestamped_events(events: DataFrame) -> DataFrame:
    timestamped_df = events.where("event_timestamp IS NOT NULL")
    return timestamped_df.withColumn("event_day", utc_day("event_timestamp"))
