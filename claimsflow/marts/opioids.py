"""Safety reviews of opioids and other controlled substances.

Intervals use a sweep-line algorithm: each emits +1 on its first day and -1 the day after its last.
The deltas are aggregated per patient and day before taking a running total. This avoids exploding
intervals into days or self-joining fills, and limits each window partition to one row per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.functions.text import normalized_name
from claimsflow.marts.selections import (
    filter_dated_fills,
    filter_dispensed_fills,
    filter_opioid_fills,
    filter_supplied_fills,
)
from claimsflow.operators.joins import lookup, salted_lookup
from claimsflow.operators.sequence import with_previous, with_preceding_sum
from claimsflow.session import checkpoint


@dataclass(frozen=True)
class ProviderThresholds:
    """The minimum number of distinct prescribers or pharmacies required to flag a patient."""

    prescribers: int = 2
    pharmacies: int = 2

    def reached(self) -> Column:
        """Return whether ``prescriber_count`` or ``pharmacy_count`` meets its threshold."""
        return expr(
            f"prescriber_count >= {self.prescribers} OR pharmacy_count >= {self.pharmacies}"
        )


def opioid_utilization_review(
    fact: DataFrame, limits: ProviderThresholds = ProviderThresholds()
) -> DataFrame:
    """Count opioid fills and distinct providers per patient, flagging those who meet ``limits``."""
    count_exprs = aliased_exprs(
        opioid_fills="count(*)",
        prescriber_count="count(DISTINCT prescriber_id)",
        pharmacy_count="count(DISTINCT pharmacy_id)",
    )
    patient_counts = filter_opioid_fills(fact).groupBy("patient_id").agg(*count_exprs)
    return patient_counts.withColumn("flagged", limits.reached())


def opioid_rolling_review(
    fact: DataFrame,
    window_days: int = 90,
    limits: ProviderThresholds = ProviderThresholds(),
) -> DataFrame:
    """Run the utilization review over a trailing window ending on each day with an opioid fill.

    A visit counts until it leaves the window or is superseded by the next visit to that provider,
    so each provider is counted once per window.
    """
    visits = (
        filter_dated_fills(filter_opioid_fills(fact))
        .selectExpr(
            "patient_id",
            "unix_date(fill_day) AS day",
            """stack(3, 'fill', '', 'prescriber', prescriber_id, 'pharmacy', pharmacy_id)
               AS (kind, provider)""",
        )
        .where("provider IS NOT NULL")
        .groupBy("patient_id", "kind", "provider", "day")
        .agg(*aliased_exprs(amount="IF(kind = 'fill', count(*), 1)"))
    )
    next_visit_expr = (
        "lead(day) OVER (PARTITION BY patient_id, kind, provider ORDER BY day)"
    )
    end_day = expr(
        f"least(day + {window_days}, IF(kind = 'fill', NULL, {next_visit_expr}))"
    )
    daily_deltas = (
        visits.withColumn("ends", end_day)
        .selectExpr(
            "patient_id",
            "kind",
            "stack(2, day, amount, ends, -amount) AS (day, change)",
        )
        .groupBy("patient_id", "day")
        .agg(
            *aliased_exprs(
                has_fill="bool_or(change > 0)",
                fills="sum(IF(kind = 'fill', change, 0))",
                prescribers="sum(IF(kind = 'prescriber', change, 0))",
                pharmacies="sum(IF(kind = 'pharmacy', change, 0))",
            )
        )
    )
    window = "OVER (PARTITION BY patient_id ORDER BY day)"
    totals = daily_deltas.selectExpr(
        "patient_id",
        "has_fill",
        "date_from_unix_date(day) AS fill_day",
        f"sum(fills) {window} AS opioid_fills",
        f"sum(prescribers) {window} AS prescriber_count",
        f"sum(pharmacies) {window} AS pharmacy_count",
    )
    return (
        totals.where("has_fill")
        .drop("has_fill")
        .withColumn("flagged", limits.reached())
    )


def opioid_sedative_overlap(
    fact: DataFrame, sedative_class: str = "Benzodiazepine"
) -> DataFrame:
    """Summarize each patient's days of overlapping opioid and sedative supply."""
    daily_deltas = (
        filter_supplied_fills(fact)
        .withColumn("is_sedative", col("drug_class") == sedative_class)
        .where("is_opioid OR is_sedative")
        .withColumn("starts", expr("bigint(unix_date(fill_day))"))
        .selectExpr(
            "*", "stack(2, starts, 1, starts + days_supply, -1) AS (day, change)"
        )
        .groupBy("patient_id", "day")
        .agg(
            *aliased_exprs(
                opioids="sum(IF(is_opioid, change, 0))",
                sedatives="sum(IF(is_sedative, change, 0))",
            )
        )
    )
    window = "OVER (PARTITION BY patient_id ORDER BY day)"
    intervals = daily_deltas.selectExpr(
        "patient_id",
        "day",
        f"lead(day) {window} - day AS days",
        f"sum(opioids) {window} > 0 AND sum(sedatives) {window} > 0 AS holds_both",
    )
    overlap_periods = (
        intervals.withColumn(
            "breaks_before", expr(f"count_if(NOT holds_both) {window}")
        )
        .where("holds_both")
        .groupBy("patient_id", "breaks_before")
        .agg(*aliased_exprs(day="min(day)", days="sum(days)"))
    )
    return overlap_periods.groupBy("patient_id").agg(
        *aliased_exprs(
            overlap_days="sum(days)",
            first_overlap_day="date_from_unix_date(int(min(day)))",
            longest_overlap_days="max(days)",
        )
    )


def early_controlled_refills(
    fact: DataFrame, drugs: DataFrame, used_share: float = 0.75
) -> DataFrame:
    """Find controlled substances refilled before ``used_share`` of the prior supply had elapsed."""
    substances = drugs.select("ndc", normalized_name("generic_name").alias("substance"))
    lag_columns = ["days_supply", "prescriber_id", "pharmacy_id"]
    fills = (
        lookup(
            filter_dispensed_fills(fact).where("is_controlled_substance"),
            substances,
            "ndc",
        )
        .where("substance IS NOT NULL")
        .select("fill_id", "patient_id", "substance", "fill_day", *lag_columns)
    )
    return (
        with_previous(
            fills, ["patient_id", "substance"], ["fill_day", "fill_id"], lag_columns
        )
        .selectExpr(
            "fill_id",
            "patient_id",
            "substance",
            "previous.fill_id AS previous_fill_id",
            "datediff(fill_day, previous.fill_day) AS days_since_previous",
            "previous.days_supply AS previous_days_supply",
            "(prescriber_id != previous.prescriber_id) IS TRUE AS other_prescriber",
            "(pharmacy_id != previous.pharmacy_id) IS TRUE AS other_pharmacy",
        )
        .where(f"days_since_previous < {used_share} * previous_days_supply")
    )


def prescriber_opioid_peers(fact: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Compute each prescriber's opioid share, with the exact rank and median in their specialty.

    Both are derived from the number of peers with a higher share, counted without sorting a whole
    specialty in one task. Joins are salted to handle skew, as most peers may have no opioid fills.
    """
    shares = fact.groupBy("prescriber_id").agg(
        *aliased_exprs(
            total_fills="count(*)",
            opioid_fills="count_if(is_opioid)",
            opioid_share="count_if(is_opioid) / count(*)",
        )
    )
    specialties = prescribers.select("prescriber_id", "specialty")
    shares = checkpoint(lookup(shares, specialties, "prescriber_id"))

    share_counts = shares.groupBy("specialty", "opioid_share").agg(
        *aliased_exprs(tied="count(*)", descending="-opioid_share")
    )
    share_counts = with_preceding_sum(
        share_counts, ["specialty"], ["descending"], "tied", "above"
    )
    peer_counts = shares.groupBy("specialty").agg(*aliased_exprs(peers="count(*)"))
    medians = (
        salted_lookup(share_counts, peer_counts, "specialty", spread_by="opioid_share")
        .where("2 * above <= peers AND peers <= 2 * (above + tied)")
        .groupBy("specialty")
        .agg(*aliased_exprs(peer_median="avg(opioid_share)"))
    )
    ranked = salted_lookup(
        shares, share_counts, "specialty", "opioid_share", spread_by="prescriber_id"
    )
    return salted_lookup(
        ranked, medians, "specialty", spread_by="prescriber_id"
    ).selectExpr(
        "prescriber_id",
        "specialty",
        "total_fills",
        "opioid_fills",
        "opioid_share",
        "peer_median",
        "above + 1 AS peer_rank",
    )
