"""Predict the rejection risk of new claims."""

from datetime import date

from pyspark.sql import DataFrame

from claimsflow.marts.selections import filter_dated_fills
from claimsflow.models.risk import RiskModel, with_hashed_features
from claimsflow.session import checkpoint

# Only fields known before adjudication. The copay and paid amounts would leak the label.
FEATURES = {
    "plan": "plan_id",
    "class": "drug_class",
    "generic": "is_generic",
    "controlled": "is_controlled_substance",
    "long_supply": "days_supply > 30",
    "cost_band": "floor(log1p(greatest(ingredient_cost, 0)))",
}


def reject_risk(fact: DataFrame, learn_before: date) -> DataFrame:
    """Return the ``rejected`` label and predicted ``risk`` for fills from ``learn_before`` on."""
    claims = checkpoint(
        with_hashed_features(filter_dated_fills(fact), FEATURES).selectExpr(
            "fill_id",
            "traits",
            "reject_code IS NOT NULL AS rejected",
            f"fill_day < DATE '{learn_before}' AS is_known",
        )
    )
    model = RiskModel.fit(claims.where("is_known"), "rejected")
    return model.score(claims.where("NOT is_known")).select(
        "fill_id", "rejected", "risk"
    )
