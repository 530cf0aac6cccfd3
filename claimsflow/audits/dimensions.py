"""Dimension audits for deduplication conflicts and re-identification risk after masking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from claimsflow.functions.expressions import aliased_exprs, quoted
from claimsflow.operators.dedupe import dedupe_dimension, drop_copies
from claimsflow.operators.joins import lookup
from claimsflow.plans.patients import mask_patients
from claimsflow.schemas import PATIENTS


def audit_dimension_conflicts(
    dimension: DataFrame, key: str, fills: DataFrame
) -> DataFrame:
    """Return raw dimension keys with conflicting rows, the differing columns and fill counts.

    Deduplication resolves conflicts by sort order, which is deterministic but not always correct.
    """
    attributes = [column for column in dimension.columns if column != key]
    deduped = dedupe_dimension(dimension, key).selectExpr(
        quoted(key), "struct(*) AS kept"
    )
    conflict_exprs = [
        when(expr(f"bool_or(NOT ({quoted(column)} <=> kept.{quoted(column)}))"), column)
        for column in attributes
    ]
    conflicts = (
        lookup(dimension.distinct(), deduped, key, must_match=True)
        .groupBy(key)
        .agg(
            *aliased_exprs(versions="count(*)"),
            concat_ws(", ", *conflict_exprs).alias("disputed_columns"),
        )
        .where("versions > 1")
    )
    fill_counts = fills.groupBy(key).agg(*aliased_exprs(fills="count(*)"))
    return lookup(conflicts, fill_counts, key).fillna(0, "fills")


def masking_exposure(snapshots: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Count the patients per snapshot who remain re-identifiable after masking (k-anonymity).

    Initials, gender, state and plan are quasi-identifiers. A patient is ``unique`` if no one else
    has the same combination, and ``exposed`` if fewer than ``min_group_size`` patients have it.
    """
    quasi_identifiers = [column for column in PATIENTS.names if column != "patient_id"]
    masked = drop_copies(mask_patients(snapshots), "patient_id", "snapshot_at")
    group_sizes = masked.groupBy("snapshot_at", *quasi_identifiers).agg(
        *aliased_exprs(size="count(*)")
    )
    return group_sizes.groupBy("snapshot_at").agg(
        *aliased_exprs(
            patients="sum(size)",
            unique_patients="count_if(size = 1)",
            exposed_patients=f"sum(IF(size < {min_group_size}, size, 0))",
        )
    )
