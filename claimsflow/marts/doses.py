"""Daily opioid doses in morphine milligram equivalents (MME), summed across overlapping fills."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_dispensed_fills, filter_opioid_fills
from claimsflow.operators.joins import lookup

_STRENGTH_MG_EXPR = (
    r"try_cast(regexp_extract(strength, r'\A(\d+(?:\.\d+)?) ?mg\z') AS decimal(19, 9))"
)
# A larger dose would overflow a long when expressed in thousandths.
_MAX_DOSE = "9e15"


def opioid_daily_dose(
    fact: DataFrame,
    drugs: DataFrame,
    factors: DataFrame,
    dose_limit: int | Decimal = 90,
) -> DataFrame:
    """Compute each patient's peak daily dose and number of days at or above ``dose_limit``.

    Only paid opioid fills count. ``factors`` holds the MME per milligram as ``factor`` per ``ndc``,
    to four decimal places; if an NDC has several, the largest is used. A fill's dose is
    strength * quantity * factor / days of supply, rounded half up to two decimal places, and
    applies to each day of supply.

    A fill is unrated if it lacks a factor, a positive supply and quantity, or a strength such as
    ``7.5 mg``. ``peak_day`` is the first day at the peak dose. Both ``peak_dose`` and ``peak_day``
    are null for patients with only unrated fills.

    Dose deltas are aggregated per patient on the days fills start or end. This avoids exploding
    fills into daily rows and limits each window partition to one row per start or end day.
    """
    if dose_limit <= 0:
        raise ValueError("The dose limit must be positive.")
    daily_deltas = (
        _with_daily_dose(
            filter_dispensed_fills(filter_opioid_fills(fact)), drugs, factors
        )
        .withColumn(
            "starts", expr("IF(dose IS NULL, NULL, bigint(unix_date(fill_day)))")
        )
        .selectExpr(
            "*", "stack(2, starts, true, starts + days_supply, false) AS (day, begins)"
        )
        .groupBy("patient_id", "day")
        .agg(
            *aliased_exprs(
                change="sum(IF(begins, dose, -dose))", fills="count_if(begins)"
            )
        )
    )
    window = "OVER (PARTITION BY patient_id ORDER BY day)"
    intervals = daily_deltas.selectExpr(
        "*", f"sum(change) {window} AS dose", f"lead(day) {window} - day AS days"
    )
    return intervals.groupBy("patient_id").agg(
        *aliased_exprs(
            rated_fills="sum(IF(day IS NULL, 0, fills))",
            unrated_fills="sum(IF(day IS NULL, fills, 0))",
            peak_dose="try_cast(max(dose) AS decimal(20, 2))",
            peak_day="date_from_unix_date(int(max_by(day, struct(dose, -day))))",
            high_dose_days=f"sum(IF(dose >= {dose_limit}, days, 0))",
        )
    )


def _with_daily_dose(
    fills: DataFrame, drugs: DataFrame, factors: DataFrame
) -> DataFrame:
    """Add the daily MME as ``dose``, which is null for unrated fills."""
    max_factors = factors.groupBy("ndc").agg(
        *aliased_exprs(factor="max(cast(factor AS decimal(7, 4)))")
    )
    mme_per_unit = lookup(
        drugs.select("ndc", "strength"), max_factors, "ndc"
    ).selectExpr("ndc", f"{_STRENGTH_MG_EXPR} * factor AS per_unit")
    total_mme_expr = "per_unit * quantity_dispensed"
    is_rated = f"""per_unit >= 0 AND quantity_dispensed > 0 AND days_supply > 0
                   AND {total_mme_expr} < {_MAX_DOSE} * days_supply"""
    # Use DIV to avoid double rounding: decimal division also rounds, which could be off by 0.01.
    dose_expr = f"round(({total_mme_expr}) DIV (days_supply * 0.001) * 0.001, 2)"
    return lookup(fills, mme_per_unit, "ndc").selectExpr(
        "*", f"IF({is_rated}, {dose_expr}, NULL) AS dose"
    )
