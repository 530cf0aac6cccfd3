"""Row-level diff between two versions of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from claimsflow.functions.expressions import aliased_exprs, quoted
from claimsflow.operators.sieve import Sieve


def diff_rows(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Return one row per changed key, with the keys, ``change_type`` and both rows as structs.

    ``change_type`` is ``insert`` (``old`` is null), ``delete`` (``new`` is null) or ``update``.
    The comparison is null-safe and covers the columns of ``new``.

    Both tables are read twice. The first pass runs eagerly and shuffles only hashes: rows with the
    same 64-bit hash are treated as unchanged. The rest are compared column by column.
    """
    bloom_filter = _build_changed_key_filter(old, new, keys)
    old = bloom_filter.caught(old)
    new = bloom_filter.caught(new)
    key_expr = f"struct({', '.join(map(quoted, keys))}) AS _key"
    row_expr = f"struct({', '.join(map(quoted, new.columns))})"
    return (
        old.selectExpr(key_expr, f"{row_expr} AS old")
        .join(new.selectExpr(key_expr, f"{row_expr} AS new"), "_key", "full")
        .where("NOT (old <=> new)")
        .selectExpr(
            "_key.*",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS change_type""",
            "old",
            "new",
        )
    )


def _build_changed_key_filter(
    old: DataFrame, new: DataFrame, keys: tuple[str, ...]
) -> Sieve:
    """Build a Bloom filter of the keys that exist in only one table or whose row hashes differ."""
    key_schema = new.select(*map(quoted, keys)).schema
    key_hash = xxhash64(
        *(col(quoted(field.name)).try_cast(field.dataType) for field in key_schema)
    )
    # xxhash64 skips nulls and JSON truncates timestamps, so hash both the columns and their JSON.
    columns = [col(quoted(name)) for name in new.columns]
    row_hash = xxhash64(*columns, to_json(struct(*columns)))
    old_hashes, new_hashes = (
        df.select(
            key_hash.alias("key_hash"), row_hash.alias("row"), lit(side).alias("side")
        )
        for side, df in enumerate((old, new))
    )
    agg_exprs = aliased_exprs(differs="min(row) != max(row) OR min(side) = max(side)")
    return Sieve(
        old_hashes.union(new_hashes)
        .groupBy("key_hash")
        .agg(*agg_exprs)
        .where("differs"),
        key_schema,
    )
