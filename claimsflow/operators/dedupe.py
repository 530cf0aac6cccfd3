"""Deterministic deduplication: the same row is kept regardless of input order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from claimsflow.functions.expressions import quoted


def ascending(columns: Iterable[str]) -> list[str]:
    """Return ascending, nulls-last SQL sort expressions for ``columns``."""
    return [f"{quoted(column)} ASC NULLS LAST" for column in columns]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL in ``order_by``, numbered in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle (for limits
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``). Each input task therefore shuffles at
    most ``limit`` rows per key, even for skewed keys. Null keys form one group.
    """
    window = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(order_by)}"
    )
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {quoted(rank_col)}")
    return ranked.where(f"{quoted(rank_col)} <= {limit}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to the SQL sort expressions in ``order_by``."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``time_col``, then by the SQL sorts in ``tiebreakers``."""
    return first_per_key(
        rows, keys, [f"{quoted(time_col)} DESC NULLS LAST", *tiebreakers]
    )


def dedupe_dimension(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key, sorting by all columns in schema order, ascending, nulls last."""
    return first_per_key(rows, keys, ascending(rows.columns))


def drop_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, assuming rows with equal keys are exact duplicates.

    Only the keys are compared, so Spark can prune columns that are unused downstream.
    """
    return first_per_key(rows, keys, ascending(keys))
