"""Anomaly scoring of claims relative to their peer groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.operators.joins import lookup
from claimsflow.operators.sequence import with_preceding_sum
from claimsflow.plans.star import star_join
from claimsflow.session import checkpoint

# Log-scaled, so that 10x and 0.1x deviate equally. The floors turn zero and negative values into
# outliers instead of nulls.
_NUMERIC_FEATURES = {
    "price": """ln(IF(ingredient_cost < 0.01, 0.01, ingredient_cost)) - ln(quantity_dispensed)
                - coalesce(ln(drug.awp_unit_price), 0)""",
    "quantity": "ln(IF(quantity_dispensed < 1, 0.1, quantity_dispensed)) - ln(days_supply)",
    "supply": "ln(IF(days_supply < 1, 0.1, days_supply))",
}

# Provider features, as (observed value, conditioning variable) pairs.
_CATEGORICAL_FEATURES = {
    "prescriber": ("prescriber.specialty", "drug_class"),
    "pharmacy": (
        "concat_ws('/', channel, string(pharmacy.state = prescriber.state))",
        "pharmacy.channel",
    ),
}

# Weight of the drug class prior, in number of claims, when estimating a drug's quartiles.
_CLASS_WEIGHT = 5

# Lower bound on the spread, in log units, so low-variance peer groups don't inflate scores.
_MIN_SPREAD = {"price": 0.1, "quantity": 0.35, "supply": 0.5}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def claim_anomaly_scores(
    fact: DataFrame, drugs: DataFrame, prescribers: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Return each claim's five feature scores, their sum, top feature (``main_reason``) and rank.

    Each score is a negative log-likelihood ratio against a typical claim, so 0 is normal and
    scores are additive. Numeric features are compared with the drug's median under a heavy-tailed
    distribution; provider features are scored by conditional frequency. Medians and quartiles are
    used because, unlike the mean, they are robust to outliers. The fewer observations a drug has,
    the more its quartiles shrink towards those of its class. Missing values score 0, as the
    rule-based checks already count them.
    """
    categorical_exprs = {
        f"{name}_{role}": sql
        for name, exprs in _CATEGORICAL_FEATURES.items()
        for role, sql in zip(("seen", "given"), exprs)
    }
    dimensions = {"drug": drugs, "prescriber": prescribers, "pharmacy": pharmacies}
    star = star_join(
        fact,
        dimensions,
        used_in=[*_NUMERIC_FEATURES.values(), *categorical_exprs.values()],
    )
    keys = (
        "fill_id",
        "patient_id",
        "prescriber_id",
        "pharmacy_id",
        "ndc",
        "drug_class",
    )
    claims = checkpoint(
        star.select(*keys, *aliased_exprs(**_NUMERIC_FEATURES, **categorical_exprs))
    )

    scored = _with_amount_scores(claims)
    for name in _CATEGORICAL_FEATURES:
        join_keys = f"{name}_given", f"{name}_seen"
        scored = lookup(
            scored,
            _conditional_rarity_scores(claims, *join_keys, f"{name}_score"),
            *join_keys,
            match_nulls=True,
        )

    reasons = (*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
    score_cols = [f"{reason}_score" for reason in reasons]
    score_structs = ", ".join(
        f"struct({r}_score AS score, '{r}' AS reason)" for r in reasons
    )
    totals = scored.selectExpr(
        *keys,
        *score_cols,
        f"{' + '.join(score_cols)} AS anomaly_score",
        f"greatest({score_structs}).reason AS main_reason",
    )
    return _with_anomaly_rank(totals)


def _with_amount_scores(claims: DataFrame) -> DataFrame:
    quartiles = ", ".join(
        f"approx_percentile({feature}, array(0.25, 0.5, 0.75), 1000) AS {feature}"
        for feature in _NUMERIC_FEATURES
    )
    class_stats = claims.groupBy("drug_class").agg(
        *aliased_exprs(in_class=f"struct({quartiles})")
    )
    drug_weights = ", ".join(
        f"count({c}) / (count({c}) + {_CLASS_WEIGHT}) AS {c}" for c in _NUMERIC_FEATURES
    )
    drug_stats = claims.groupBy("ndc").agg(
        *aliased_exprs(in_drug=f"struct({quartiles})", trust=f"struct({drug_weights})")
    )
    joined = lookup(
        lookup(claims, drug_stats, "ndc"), class_stats, "drug_class", match_nulls=True
    )

    scores = {}
    for feature, min_spread in _MIN_SPREAD.items():
        q1, median, q3 = (
            f"(in_class.{q} + coalesce(trust.{feature} * (in_drug.{q} - in_class.{q}), 0))"
            for q in (f"{feature}[{i}]" for i in range(3))
        )
        spread = f"greatest(({q3} - {q1}) / {_NORMAL_IQR}, {min_spread})"
        z_score = f"({feature} - {median}) / {spread}"
        # Student's t with four degrees of freedom.
        scores[f"{feature}_score"] = expr(
            f"coalesce(2.5 * log1p(pow({z_score}, 2) / 4), 0)"
        )
    return joined.withColumns(scores)


def _conditional_rarity_scores(
    claims: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    counts = claims.groupBy(group_col, value_col).count()
    max_counts = counts.groupBy(group_col).agg(*aliased_exprs(most="max(count)"))
    joined = lookup(counts, max_counts, group_col, match_nulls=True)
    return joined.selectExpr(group_col, value_col, f"ln(most / count) AS {output_col}")


def _with_anomaly_rank(claims: DataFrame) -> DataFrame:
    rank_input = claims.selectExpr("*", "-anomaly_score AS descending", "1 AS one")
    ranked = with_preceding_sum(
        rank_input, [], ["descending", "fill_id"], "one", "above"
    )
    return ranked.selectExpr(*claims.columns, "above + 1 AS anomaly_rank")
