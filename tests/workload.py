"""Collect Spark task metrics for a block of code from the session's in-memory status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Rows read from files, maximum shuffle rows read by one task, and shuffle write totals."""

    rows_read: int = 0
    most_shuffled: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def workload(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a ``WorkloadMetrics`` that is populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        for task_index in range(tasks.size()):
            task_metrics = tasks.apply(task_index).taskMetrics().get()
            metrics.rows_read += task_metrics.inputMetrics().recordsRead()
            shuffle_rows_read = task_metrics.shuffleReadMetrics().recordsRead()
            metrics.most_shuffled = max(metrics.most_shuffled, shuffle_rows_read)
            metrics.rows_shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics.bytes_shuffled += task_metrics.shuffleWriteMetrics().bytesWritten()
