"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsflow.session import setting

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def stream_writer(
    df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer that triggers at ``interval``, or ``availableNow`` if unset."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch id.

    The last batch can be replayed after a restart, so ``handler`` must be idempotent. If the query
    is stateful, it must also evaluate the batch exactly once. Unless the session configures a state
    store, RocksDB keeps state on disk, where it can exceed executor memory.
    """

    def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a streaming session, but batch joins need it to handle skew.
        with setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"):
            handler(batch_df, batch_id)

    spark = df.sparkSession
    writer = stream_writer(df, checkpoint_dir, interval).outputMode("update")
    with _QUERY_START_LOCK, setting(
        spark, _STATE_STORE_CONF, spark.conf.get(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    ):
        return writer.foreachBatch(handle_with_aqe).start()
