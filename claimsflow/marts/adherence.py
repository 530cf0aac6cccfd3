"""Medication adherence metrics for long-term therapies.

Fills are aggregated per day before applying per-patient windows, so a window partition has at most
one row per calendar day, even for a skewed patient id. Days of supply are added to epoch days
rather than dates, so an extreme value can't overflow.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_dispensed_fills, filter_supplied_fills
from claimsflow.operators.sequence import with_previous

MAINTENANCE_DRUGS = "drug_class = 'Statin' OR startswith(drug_class, 'Antidiabetic')"

_THERAPY = ("patient_id", "drug_class")
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def refill_gaps(fact: DataFrame, classes: str = MAINTENANCE_DRUGS) -> DataFrame:
    """Compute the days since the patient's previous same-class fill ran out (negative if early)."""
    fills = (
        filter_dispensed_fills(fact)
        .where(classes)
        .select("fill_id", *_THERAPY, "fill_day", "days_supply")
    )
    return with_previous(
        fills, _THERAPY, ["fill_day", "fill_id"], ["days_supply"]
    ).selectExpr(
        "fill_id",
        *_THERAPY,
        "fill_day",
        "previous.fill_day AS previous_fill_day",
        "previous.days_supply AS previous_days_supply",
        "datediff(fill_day, previous.fill_day) - previous.days_supply AS gap_days",
    )


def adherence_days_covered(
    fact: DataFrame, classes: str = MAINTENANCE_DRUGS
) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient, drug class and year.

    The period runs from the year's first fill to year end, and early refills carry forward. Covered
    days are the lesser of the total supply and the minimum, over all fills, of the prior supply
    plus the days left in the year.
    """
    daily_fills = (
        filter_supplied_fills(fact)
        .where(classes)
        .groupBy(*_THERAPY, "fill_day")
        .agg(
            *aliased_exprs(
                year="year(fill_day)", fills="count(*)", supply="sum(days_supply)"
            )
        )
    )
    prior_window = f"OVER (PARTITION BY patient_id, drug_class, year ORDER BY fill_day {_PRECEDING_ROWS_FRAME})"
    return (
        daily_fills.selectExpr(
            "*",
            f"coalesce(sum(supply) {prior_window}, 0) AS supply_before",
            "datediff(make_date(year, 12, 31), fill_day) + 1 AS days_left",
        )
        .groupBy(*_THERAPY, "year")
        .agg(
            *aliased_exprs(
                fills="sum(fills)",
                period_days="max(days_left)",
                covered_days="int(least(sum(supply), min(supply_before + days_left)))",
            )
        )
        .withColumn("covered_share", expr("covered_days / period_days"))
    )


def therapy_episodes(fact: DataFrame, allowed_gap_days: int = 30) -> DataFrame:
    """Sessionize fills per patient and class, splitting on gaps over ``allowed_gap_days``."""
    daily_fills = (
        filter_supplied_fills(fact)
        .where("drug_class IS NOT NULL")
        .groupBy(*_THERAPY, "fill_day")
        .agg(
            *aliased_exprs(
                fills="count(*)",
                supply="sum(days_supply)",
                runs_out="unix_date(fill_day) + bigint(max(days_supply))",
            )
        )
    )
    window_spec = "PARTITION BY patient_id, drug_class ORDER BY fill_day"
    gap_expr = f"unix_date(fill_day) - max(runs_out) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
    episode_start_expr = (
        f"max(IF(gap <= {allowed_gap_days}, NULL, fill_day)) OVER ({window_spec})"
    )
    return (
        daily_fills.withColumn("gap", expr(gap_expr))
        .withColumn("first_fill_day", expr(episode_start_expr))
        .groupBy(*_THERAPY, "first_fill_day")
        .agg(
            *aliased_exprs(
                last_fill_day="max(fill_day)",
                fills="sum(fills)",
                supplied_days="sum(supply)",
                episode_days="max(runs_out) - unix_date(first_fill_day)",
            )
        )
    )
