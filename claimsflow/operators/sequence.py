"""Distributed prefix scans (running aggregates) over groups of any size.

A plain window sorts an entire group in one task. Here rows are first range-partitioned by
(keys, order_by) into similarly sized blocks, so a large group spans many blocks. Each block is
scanned independently, and one partial aggregate per group and block is carried into later blocks.

The ``order_by`` columns sort ascending, nulls first, and must uniquely identify a row in its group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, spark_partition_id, struct

from claimsflow.operators.joins import lookup
from claimsflow.session import checkpoint_with_metrics


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    into: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows, or 0 for its first row."""
    scanned = _scan(df, keys, order_by, value_col, F.sum)
    running_sum = expr("coalesce(_in_block, 0) + coalesce(_carried, 0)")
    return scanned.withColumn(into, running_sum).drop("_in_block", "_carried")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str | Column,
    into: str,
) -> DataFrame:
    """Add the max of ``value_col`` over the group's preceding rows, or null for its first row."""
    scanned = _scan(df, keys, order_by, value_col, F.max)
    running_max = greatest("_in_block", "_carried")
    return scanned.withColumn(into, running_max).drop("_in_block", "_carried")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct with the previous row's ``order_by`` and ``columns`` values."""
    return with_preceding_max(
        df, keys, order_by, struct(*order_by, *columns), "previous"
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str | Column,
    agg_fn: Callable[[str | Column], Column],
) -> DataFrame:
    """Aggregate a block's preceding rows into ``_in_block`` and prior blocks into ``_carried``."""
    # Range bounds are sampled, so checkpoint to ensure both branches read the same blocks.
    blocks, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        ),
        blocks="coalesce(max(_block), 0) + 1",
    )
    frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, "_block").orderBy(*order_by).rowsBetween(*frame)
    )
    block_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    block_prefixes = (
        blocks.groupBy(*keys, "_block")
        .agg(agg_fn(value_col).alias("_carried"))
        .withColumn("_carried", agg_fn("_carried").over(block_window))
        .where("_carried IS NOT NULL")
    )
    partitioned = blocks.repartitionById(metrics["blocks"], "_block")
    scanned = partitioned.withColumn("_in_block", agg_fn(value_col).over(row_window))
    return lookup(scanned, block_prefixes, *keys, "_block", match_nulls=True).drop(
        "_block"
    )
