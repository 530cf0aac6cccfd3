"""Forecast plan spend per patient over the coming months."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, log1p

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_dispensed_fills
from claimsflow.session import checkpoint_with_metrics

# Filters selecting the past fills used for count and cost features. ``age`` is fill age in days.
_LOOKBACK_FILTERS = {
    "month": "age <= 30",
    "quarter": "age <= 91",
    "half_year": "age <= 182",
    "year": "age <= 365",
    "ongoing": "days_supply >= 28 AND age <= days_supply + 15L",
    "ongoing_refills": "days_supply >= 28 AND age <= days_supply + 15L AND refill_number > 0",
}

_AGGREGATE_TEMPLATES = {
    "any": "sign(count_if({chosen}))",
    "fills": "log1p(count_if({chosen}))",
    "spend": "log1p(greatest(sum(IF({chosen}, plan_paid_amount, 0)), 0))",
}

_FEATURES = {
    "log_days_idle": "log1p(min(IF(age > 0, age, NULL)))",
    **{
        f"{agg_name}_{lookback}": sql.format(chosen=f"age > 0 AND {condition}")
        for lookback, condition in _LOOKBACK_FILTERS.items()
        for agg_name, sql in _AGGREGATE_TEMPLATES.items()
    },
}


def forecast_spend(fact: DataFrame, start: date, months: int = 6) -> DataFrame:
    """Return predicted and actual spend over the next ``months`` per patient seen before ``start``.

    Training uses a cutoff ``months`` earlier, so its labels are fully observed by ``start``. The
    model is a ridge regression on log spend, fitted in one pass.
    """
    patients, metrics = checkpoint_with_metrics(
        _build_patient_features(fact, start, months),
        examples="count_if(is_example)",
        lowest="min(IF(is_example, label, NULL))",
        highest="max(IF(is_example, label, NULL))",
    )
    if metrics["lowest"] == metrics["highest"]:
        log_spend = f"{metrics['highest'] or 0.0}D"
    else:
        log_spend = _fit_regression(patients.where("is_example"), metrics["examples"])
    return patients.where("NOT is_example").selectExpr(
        "patient_id",
        "actual_spend",
        f"expm1(greatest({log_spend}, 0)) AS predicted_spend",
    )


def _fit_regression(train_df: DataFrame, num_examples: int) -> str:
    """Fit the regression and return it as SQL. Regularization decreases with ``num_examples``."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = LinearRegression(regParam=10 / num_examples, solver="normal").fit(
        assembler.transform(train_df)
    )
    terms = (
        f"{weight}D * {name}"
        for name, weight in zip(_FEATURES, model.coefficients.toArray())
    )
    return " + ".join([f"{model.intercept}D", *terms])


def _build_patient_features(fact: DataFrame, start: date, months: int) -> DataFrame:
    """Build per-patient features and spend labels as of ``start`` and ``months`` before it."""
    cutoffs = f"""stack(2, false, DATE '{start}', true, add_months(DATE '{start}', -{months}))
                  AS (is_example, cutoff)"""
    in_horizon = f"fill_day >= cutoff AND fill_day < add_months(cutoff, {months})"
    spend = f"cast(greatest(sum(IF({in_horizon}, plan_paid_amount, 0)), 0) AS decimal(20, 2))"
    return (
        filter_dispensed_fills(fact)
        .selectExpr("*", cutoffs)
        .withColumn("age", datediff("cutoff", "fill_day"))
        .groupBy("patient_id", "is_example")
        .agg(*aliased_exprs(**_FEATURES, actual_spend=spend))
        .where("log_days_idle IS NOT NULL")
        .withColumn("label", log1p("actual_spend"))
    )
