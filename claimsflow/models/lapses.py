"""Predict the risk that a patient does not refill a drug on time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_supplied_fills
from claimsflow.models.risk import RiskModel, with_hashed_features
from claimsflow.operators.joins import lookup
from claimsflow.session import checkpoint

# Features use only the current fill and earlier days, to avoid target leakage.
FEATURES = {
    "class": "drug_class",
    "supply_band": "floor(log2(days_supply))",
    "refill": "least(refill_number, 3)",
    "channel": "channel",
    "earlier_fills": "least(earlier_days, 5)",
    "weeks_late": "IF(days_late IS NULL, NULL, least(greatest(floor(days_late / 7), -1), 8))",
    "habit": "floor(late_share * 5)",
}

_FILL_DAY_KEYS = ("patient_id", "drug_class", "fill_day")


def refill_lapse_risk(fact: DataFrame, year: int, grace_days: int = 15) -> DataFrame:
    """Return the ``lapsed`` label and predicted ``risk`` for fills dated and due within ``year``.

    A fill lapses if no later fill of the same drug class occurs within its days supply plus
    ``grace_days``. The model is trained on fills that were due before ``year``.
    """
    fills = filter_supplied_fills(fact).where("drug_class IS NOT NULL")
    enriched = lookup(
        fills, _build_fill_day_history(fills, grace_days), *_FILL_DAY_KEYS
    )
    deadline = f"unix_date(fill_day) + bigint(days_supply) + {grace_days}"
    examples = checkpoint(
        with_hashed_features(enriched, FEATURES).selectExpr(
            "fill_id",
            "fill_day",
            "traits",
            f"{deadline} AS deadline",
            f"(unix_date(next_day) <= {deadline}) IS NOT TRUE AS lapsed",
        )
    )
    train_df = examples.where(f"deadline < unix_date(DATE '{year}-01-01')")
    scoring_df = examples.where(
        f"year(fill_day) = {year} AND deadline <= unix_date(DATE '{year}-12-31')"
    )
    return (
        RiskModel.fit(train_df, "lapsed")
        .score(scoring_df)
        .select("fill_id", "lapsed", "risk")
    )


def _build_fill_day_history(fills: DataFrame, grace_days: int) -> DataFrame:
    """Return refill history and the next fill date, one row per patient, drug class and day."""
    fill_days = fills.groupBy(*_FILL_DAY_KEYS).agg(
        *aliased_exprs(supply="bigint(max(days_supply))")
    )
    class_window = "OVER (PARTITION BY patient_id, drug_class ORDER BY fill_day)"
    # Repartition by patient so the per-class and per-patient windows share one shuffle.
    history = fill_days.repartition("patient_id").selectExpr(
        *_FILL_DAY_KEYS,
        f"row_number() {class_window} - 1 AS earlier_days",
        f"datediff(fill_day, lag(fill_day) {class_window}) - lag(supply) {class_window} AS days_late",
        f"lead(fill_day) {class_window} AS next_day",
    )
    late_share = f"""avg(int(days_late > {grace_days})) OVER (
        PARTITION BY patient_id ORDER BY unix_date(fill_day)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    return history.withColumn("late_share", expr(late_share))
