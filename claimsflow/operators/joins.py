"""Equi-joins between a large, possibly skewed table and a table with few rows per key.

A side is broadcast only if it is under the session's broadcast threshold. Otherwise both sides are
shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks.

AQE only does so when each side feeds the join from its own shuffle and nothing downstream relies
on the join's partitioning. A plain join breaks this in the most common cases: a right side that
was just deduplicated by the join key, or a second join on the same key. Each join here therefore
also matches on a seeded hash of its keys, which forces a distinct partitioning.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from claimsflow.functions.expressions import quoted
from claimsflow.session import checkpoint_with_metrics, shuffle_partitions


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    must_match: bool = False,
    match_nulls: bool = False,
    where: str = "true",
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``keys``, adding the lookup's non-key columns.

    Unmatched rows get nulls, or are dropped if ``must_match`` is set. Null keys only match if
    ``match_nulls`` is set. ``where`` is an additional SQL join condition.
    """
    joined = _join(df, lookup_df, keys, "left", match_nulls, where)
    if must_match:
        # Unlike an inner join, this stops Spark from broadcasting ``df`` based on its on-disk size.
        joined = joined.where(f"_other_hash <=> {_seeded_hash(lookup_df, keys)}")
    return joined.drop("_other_hash", *(f"_other_key_{key}" for key in keys))


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, spread_by: str
) -> DataFrame:
    """Run a null-safe ``lookup``, salted by ``spread_by`` to distribute each key across tasks.

    AQE detects skew from compressed sizes, so it misses skew in narrow, highly compressible rows.
    Each row of ``lookup_df`` is replicated only for the salts that occur with its key, so rare
    keys add no overhead. ``df`` is read twice.
    """
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated = lookup(
        salted.select(*keys, "_salt").distinct(), lookup_df, *keys, match_nulls=True
    )
    return lookup(salted, replicated, *keys, "_salt", match_nulls=True).drop("_salt")


def semi_join(df: DataFrame, keys: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Return rows with a match in ``keys``, which must be distinct and have only key columns."""
    return _join(df, keys, keys.columns, "left_semi", match_nulls)


def anti_join(df: DataFrame, keys: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Return rows with no match in ``keys``, which must be distinct and have only key columns."""
    return _join(df, keys, keys.columns, "left_anti", match_nulls)


def key_bytes_sql(key: str, where: str = "true") -> str:
    """Return a SQL aggregate estimating the join key bytes, with overhead, of matching rows."""
    size = f"coalesce(octet_length(string({quoted(key)})), 0) + 48"
    return f"coalesce(sum(IF({where}, {size}, 0)), 0)"


def broadcast_if_small(keys: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size from ``key_bytes_sql`` is within the session's threshold.

    Spark has no size statistics once lineage is truncated, and would shuffle the large side of the
    join before discovering that the other side is small.
    """
    threshold = keys.sparkSession._jconf.autoBroadcastJoinThreshold()
    return broadcast(keys) if size_bytes <= threshold else keys


def materialize_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint the distinct keys of ``df``, with a broadcast hint if they are small enough.

    Useful for looking up a batch's keys in a much larger table without shuffling that table.
    """
    keys, metrics = checkpoint_with_metrics(
        df.select(key).distinct(), size=key_bytes_sql(key)
    )
    return broadcast_if_small(keys, metrics["size"])


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    where: str = "true",
) -> DataFrame:
    key_hash = _seeded_hash(right, keys)
    key_aliases = {quoted(key): quoted(f"_other_key_{key}") for key in keys}
    aliased_right = right.selectExpr(
        f"{key_hash} AS _other_hash",
        *(
            f"{name} AS {key_aliases.get(name, name)}"
            for name in map(quoted, right.columns)
        ),
    )
    eq_op = "<=>" if match_nulls else "="
    key_conditions = [
        f"{left_key} {eq_op} {right_key}" for left_key, right_key in key_aliases.items()
    ]
    condition = " AND ".join(
        [f"{key_hash} = _other_hash", *key_conditions, f"({where})"]
    )
    return left.join(aliased_right, expr(condition), how)


def _seeded_hash(df: DataFrame, keys: Sequence[str]) -> str:
    seed = zlib.crc32(repr(df.columns).encode())
    return f"xxhash64({seed}, {', '.join(map(quoted, keys))})"
