"""Claims operations metrics: rejections, claim lag, billing errors and audit samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, months_between

from claimsflow.functions.dates import utc_month
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_dispensed_fills, paid
from claimsflow.operators.dedupe import top_per_key
from claimsflow.operators.history import join_as_of
from claimsflow.operators.joins import lookup


def reject_rate(fills: DataFrame) -> DataFrame:
    """Compute the rate of each reject code per pharmacy and plan."""
    outcome_counts = fills.groupBy("pharmacy_id", "plan_id", "reject_code").agg(
        *aliased_exprs(rejected_claims="count(*)")
    )
    total_claims = expr("sum(rejected_claims) OVER (PARTITION BY pharmacy_id, plan_id)")
    return (
        outcome_counts.withColumn("total_claims", total_claims)
        .where("reject_code IS NOT NULL")
        .withColumn("reject_rate", expr("rejected_claims / total_claims"))
    )


def claim_lag_triangle(fills: DataFrame) -> DataFrame:
    """Compute the cumulative share of claims ingested, by fill month and months of lag."""
    fill_month = utc_month("fill_date_parsed")
    lag = months_between(utc_month("_ingested_at"), "fill_month").cast("int")
    lag_totals = (
        fills.withColumn("fill_month", fill_month)
        .groupBy("fill_month", lag.alias("lag_months"))
        .agg(*aliased_exprs(fills="count(*)", plan_paid="sum(plan_paid_amount)"))
        .where("lag_months IS NOT NULL")
    )
    completion_expr = """sum(fills) OVER (PARTITION BY fill_month ORDER BY lag_months)
               / sum(fills) OVER (PARTITION BY fill_month)"""
    return lag_totals.withColumn("complete_share", expr(completion_expr))


def duplicate_billing(fills: DataFrame) -> DataFrame:
    """Find paid claims with the same patient, drug and day but different claim ids.

    Deduplication is keyed on the id, so it doesn't catch these. ``excess_paid`` is the total plan
    payment minus the largest single payment.
    """
    excess_expr = (
        "cast(sum(plan_paid_amount) - max(plan_paid_amount) AS decimal(20, 2))"
    )
    return (
        filter_dispensed_fills(fills)
        .where("ndc IS NOT NULL")
        .groupBy("patient_id", "ndc", "fill_day")
        .agg(
            *aliased_exprs(
                paid_claims="count(*)",
                first_fill_id="min(fill_id)",
                last_fill_id="max(fill_id)",
                several_pharmacies="(min(pharmacy_id) != max(pharmacy_id)) IS TRUE",
                excess_paid=excess_expr,
            )
        )
        .where("paid_claims > 1")
    )


def coverage_mismatches(fills: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize paid claims filled while the patient was on another plan, by plan and year."""
    claims = filter_dispensed_fills(fills).where("plan_id IS NOT NULL")
    is_mismatch = "version.plan_id != plan_id"
    return (
        join_as_of(claims, history, "patient_id", "fill_date_parsed")
        .groupBy("plan_id", *aliased_exprs(year="year(fill_day)"))
        .agg(
            *aliased_exprs(
                paid_claims="count(*)",
                unknown_coverage="count_if(version.plan_id IS NULL)",
                on_other_plan=f"count_if({is_mismatch})",
                paid_for_other_plans=f"sum(plan_paid_amount) FILTER (WHERE {is_mismatch})",
            )
        )
    )


def claim_audit_sample(
    fills: DataFrame, per_pharmacy: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of paid claims, stratified by pharmacy, with sampling weights.

    Claims are ranked by a seeded hash of their id, so the sample is deterministic across reruns
    and task retries.
    """
    eligible = paid(fills).where("pharmacy_id IS NOT NULL")
    eligible = eligible.selectExpr(
        "fill_id",
        "pharmacy_id",
        "plan_paid_amount",
        f"xxhash64({seed}L, fill_id) AS draw",
    )
    sampled = top_per_key(
        eligible, ["pharmacy_id"], ["draw", "fill_id"], per_pharmacy, "place"
    )
    weights = eligible.groupBy("pharmacy_id").agg(
        *aliased_exprs(
            eligible_fills="count(*)",
            weight=f"count(*) / least(count(*), {per_pharmacy})",
        )
    )
    return lookup(sampled.drop("draw", "place"), weights, "pharmacy_id")
