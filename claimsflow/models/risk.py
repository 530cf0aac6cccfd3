"""Binary classification on hashed categorical features."""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.session import checkpoint_with_metrics

# Feature hashing fixes the number of weights regardless of feature cardinality.
_NUM_WEIGHTS = 2**13

# L2 regularization strength. Its effect decreases as the training set grows.
_PRIOR_PRECISION = 5.0


def with_hashed_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add ``traits``, an array with one hash per SQL expression. Each should be low-cardinality."""
    hash_exprs = ", ".join(
        f"xxhash64('{name}', {sql})" for name, sql in features.items()
    )
    return df.withColumn("traits", expr(f"array({hash_exprs})"))


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on ``traits``, stored as plain coefficients for easy serialization.

    Null is treated as its own category, and unseen values have no dedicated weight.
    """

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> "RiskModel":
        """Fit a model that predicts the boolean ``label_col`` from ``traits``.

        Examples with identical features and label are aggregated into one weighted row, so the
        cost per iteration does not grow with the number of claims.
        """
        weighted = train_df.groupBy(
            "traits", *aliased_exprs(label=f"double({label_col})")
        ).count()
        # Sort so that floating-point sums don't depend on input row order.
        examples, metrics = checkpoint_with_metrics(
            weighted.sortWithinPartitions("traits", "label"),
            yes="coalesce(sum(count * label), 0)",
            no="coalesce(sum(count * (1 - label)), 0)",
        )
        if not (metrics["yes"] and metrics["no"]):
            return cls(math.log((metrics["yes"] + 1) / (metrics["no"] + 1)), [0.0])
        encoder = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_NUM_WEIGHTS
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / (metrics["yes"] + metrics["no"]),
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ).fit(encoder.transform(examples))
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability ``risk`` to a batch or streaming input with ``traits``."""
        weights = f"from_json('{json.dumps(self.weights)}', 'array<double>')"
        # ``hash`` matches the function ``HashingTF`` uses to assign feature indices.
        add_weight = f"(margin, trait) -> margin + {weights}[pmod(hash(trait), {len(self.weights)})]"
        margin = f"aggregate(traits, {self.intercept}D, {add_weight})"
        return df.withColumn("risk", expr(f"1 / (1 + exp(-{margin}))"))
