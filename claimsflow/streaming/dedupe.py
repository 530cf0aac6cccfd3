"""Deduplication of the event stream."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from claimsflow.plans.events import ARRIVAL_ORDER, parse_events
from claimsflow.session import shuffle_partitions

_BUCKETS_PER_TASK = 16


def first_in_batch(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in each micro-batch, ordered by ``order_by``. Keeps no state.

    ``dropDuplicates`` stores only keys in state, but keeps an arbitrary duplicate within a batch
    and shuffles all of a key's rows to one task. Streaming doesn't support window functions to rank
    them first, so rows are deduplicated map-side and then again in hash buckets, several per task.
    """
    arrow_schema = to_arrow_schema(df.schema)

    def dedupe_table(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in order_by], null_placement="at_start"
        )
        indexed = table.select(keys).append_column(
            "_row", pa.array(np.arange(len(table)))
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return table.take(first_indices["_row_min"]).cast(arrow_schema)

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from dedupe_table(pa.table(batch)).to_batches()

    num_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    return (
        df.mapInArrow(dedupe_batches, df.schema)
        .groupBy(pmod(xxhash64(*keys), lit(num_buckets)))
        .applyInArrow(dedupe_table, df.schema)
    )


def distinct_events(messages: DataFrame) -> DataFrame:
    """Keep the first arrival per event ID, however late duplicates arrive. State holds only IDs."""
    events = parse_events(messages).where("event_id IS NOT NULL")
    return first_in_batch(events, ["event_id"], ARRIVAL_ORDER).dropDuplicates(
        ["event_id"]
    )


def recent_distinct_events(messages: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate events by ID and timestamp, using an event-time watermark.

    State stays bounded, but events that arrive more than ``watermark_delay`` late are dropped.
    """
    keys = ["event_id", "event_timestamp"]
    events = first_in_batch(
        parse_events(messages).dropna(subset=keys), keys, ARRIVAL_ORDER
    )
    return events.withWatermark("event_timestamp", watermark_delay).dropDuplicates(keys)
