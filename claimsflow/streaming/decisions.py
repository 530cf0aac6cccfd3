"""Streaming jobs that track claim status and unclaimed approvals from the event feed.

Per-claim state is kept in Spark's state store. Each micro-batch looks up only its own claims and
reads no stored table, so its cost doesn't grow with the stream's history.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimsflow.lakehouse import Lakehouse
from claimsflow.plans import events
from claimsflow.schemas import LONG, TIMESTAMP, text_schema, schema
from claimsflow.streaming.dedupe import distinct_events
from claimsflow.streaming.runner import for_each_batch
from claimsflow.streaming.sinks import UpsertSink

CLAIM_STATUS = UpsertSink(
    "gold",
    "claim_status",
    schema(
        text_schema("fill_id", "status"),
        decided_at=TIMESTAMP,
        attempts=LONG,
        rejections=LONG,
        seconds_to_approval=LONG,
    ),
    key="fill_id",
    dated_by="decided_at",
)

UNCLAIMED_APPROVALS = UpsertSink(
    "gold",
    "unclaimed_approvals",
    schema(
        text_schema("event_id", "fill_id", "pharmacy_id"), event_timestamp=TIMESTAMP
    ),
    key="event_id",
    dated_by="event_timestamp",
)


def track_claim_status(
    lake: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each claim's latest decision into ``CLAIM_STATUS``, handling out-of-order events."""
    statuses = events.claim_status(events.filter_decisions(distinct_events(messages)))
    upsert_batch = partial(CLAIM_STATUS.upsert, lake)
    return for_each_batch(
        statuses, upsert_batch, lake.progress_folder(CLAIM_STATUS.name), every
    )


def track_unclaimed_approvals(
    lake: Lakehouse,
    messages: DataFrame,
    claims: DataFrame,
    wait_hours: int = 26,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``UNCLAIMED_APPROVALS``: approvals with no matching raw claim within ``wait_hours``.

    A watermarked outer join would drop very late data on either side and never emit the newest
    approvals. Instead, each approval is inserted immediately and deleted once it is matched.
    """
    approvals = events.filter_decisions(distinct_events(messages)).where(
        "status = 'APPROVED'"
    )
    approvals = approvals.select(UNCLAIMED_APPROVALS.columns.names)
    flagged_df = events.with_answered(
        approvals, events.claim_arrivals(claims), wait_hours * 3600
    )
    upsert_batch = partial(UNCLAIMED_APPROVALS.upsert, lake, delete_if="is_answered")
    return for_each_batch(
        flagged_df, upsert_batch, lake.progress_folder(UNCLAIMED_APPROVALS.name), every
    )
