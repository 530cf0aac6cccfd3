"""Graph analyses of patients and prescribers linked by opioid fills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.opioids import ProviderThresholds, opioid_utilization_review
from claimsflow.marts.selections import filter_opioid_fills
from claimsflow.operators.graph import connected_components, propagate_scores
from claimsflow.operators.joins import lookup
from claimsflow.session import checkpoint


def opioid_network_groups(fact: DataFrame) -> DataFrame:
    """Assign each patient to a connected component of the patient-prescriber opioid graph.

    Components are computed on the much smaller prescriber-only graph. Each patient's prescribers
    are linked to the one with the lowest id, and the patient inherits that prescriber's component.
    """
    edges = checkpoint(
        filter_opioid_fills(fact).select("patient_id", "prescriber_id").distinct()
    )
    patient_nodes = edges.groupBy("patient_id").agg(
        *aliased_exprs(node="min(prescriber_id)")
    )
    components = connected_components(
        lookup(edges, patient_nodes, "patient_id"), "prescriber_id", "node"
    )

    prescribers = edges.selectExpr("prescriber_id AS node").distinct()
    members = lookup(
        patient_nodes.unionByName(prescribers, allowMissingColumns=True),
        components,
        "node",
    )
    members = members.withColumn("root", coalesce("root", "node"))
    groups = members.groupBy("root").agg(
        *aliased_exprs(
            group_id="min(patient_id)",
            group_patients="count(patient_id)",
            group_prescribers="count_if(patient_id IS NULL)",
        )
    )
    return lookup(members.where("patient_id IS NOT NULL"), groups, "root").drop(
        "node", "root"
    )


def opioid_risk_propagation(
    fact: DataFrame,
    iterations: int = 10,
    seed_share: float = 0.5,
    limits: ProviderThresholds = ProviderThresholds(),
) -> DataFrame:
    """Score each prescriber from 0 to 1 by propagating risk from flagged patients."""
    fills = checkpoint(
        filter_opioid_fills(fact).select(
            "patient_id", "prescriber_id", "pharmacy_id", "is_opioid"
        )
    )
    review = opioid_utilization_review(fills, limits)
    seeds = review.selectExpr("patient_id", "double(flagged) AS seed")
    weights = fills.groupBy("patient_id", "prescriber_id").agg(
        *aliased_exprs(weight="count(*)")
    )
    edges = checkpoint(lookup(weights, seeds, "patient_id"))

    scores = propagate_scores(
        edges, "patient_id", "prescriber_id", iterations, seed_share
    )
    prescribers = edges.groupBy("prescriber_id").agg(
        *aliased_exprs(patients="count(*)", flagged_patients="count_if(seed = 1)")
    )
    return lookup(prescribers, scores, "prescriber_id").withColumnRenamed(
        "score", "risk_score"
    )
