"""Build data marts from the materialized star schema and publish them to the gold layer."""

import inspect

from claimsflow.jobs.gold import publish, get_star_table
from claimsflow.lakehouse import Lakehouse
from claimsflow.marts import (
    adherence,
    claims,
    costs,
    doses,
    drug_use,
    labels,
    networks,
    opioids,
)
from claimsflow.models.anomalies import claim_anomaly_scores
from claimsflow.models.segments import segment_patients
from claimsflow.plans.labels import blend_by_code, blend_by_name
from claimsflow.plans.patients import (
    fills_as_of_patient,
    mask_patients,
    plan_change_history,
)
from claimsflow.sources.table import Table

MARTS = {
    "adherence_days_covered": adherence.adherence_days_covered,
    "approx_cost_quantiles": costs.approx_cost_quantiles,
    "claim_anomaly_scores": claim_anomaly_scores,
    "claim_audit_sample": claims.claim_audit_sample,
    "claim_lag_triangle": claims.claim_lag_triangle,
    "co_dispensed_classes": drug_use.co_dispensed_classes,
    "coverage_mismatches": claims.coverage_mismatches,
    "drug_mart_by_code": blend_by_code,
    "drug_mart_by_name": blend_by_name,
    "duplicate_billing": claims.duplicate_billing,
    "early_controlled_refills": opioids.early_controlled_refills,
    "fills_as_of_patient": fills_as_of_patient,
    "fuzzy_label_match": labels.fuzzy_label_match,
    "generic_rate_trend": drug_use.generic_rate_trend,
    "generic_savings": costs.generic_savings,
    "label_reference_summary": labels.label_reference_summary,
    "member_month_cost": costs.member_month_cost,
    "opioid_daily_dose": doses.opioid_daily_dose,
    "opioid_network_groups": networks.opioid_network_groups,
    "opioid_risk_propagation": networks.opioid_risk_propagation,
    "opioid_rolling_review": opioids.opioid_rolling_review,
    "opioid_sedative_overlap": opioids.opioid_sedative_overlap,
    "opioid_utilization_review": opioids.opioid_utilization_review,
    "patient_segments": segment_patients,
    "patient_sketches": drug_use.patient_sketches,
    "patients_masked": mask_patients,
    "plan_change_history": plan_change_history,
    "plan_cost_trend": costs.plan_cost_trend,
    "prescriber_opioid_peers": opioids.prescriber_opioid_peers,
    "refill_gaps": adherence.refill_gaps,
    "reject_rate": claims.reject_rate,
    "spend_change_causes": costs.spend_change_causes,
    "therapy_episodes": adherence.therapy_episodes,
    "top_drugs_by_payer": costs.top_drugs_by_payer,
}

# Maps mart function parameter names to the gold tables passed in for them.
_INPUT_TABLES = {
    "fact": "fact_fills",
    "fills": "fact_fills",
    "history": "dim_patient",
    "patients": "dim_patient_current",
    "pharmacies": "dim_pharmacy",
    "prescribers": "dim_prescriber",
    "plans": "dim_plan",
    "drugs": "dim_drug",
    "labels": "drug_labels",
}


def publish_mart(lake: Lakehouse, name: str, **options: object) -> Table:
    """Build ``MARTS[name]`` with ``options`` and overwrite the gold table of the same name."""
    build_mart = MARTS[name]
    table_params = (
        inspect.signature(build_mart).parameters.keys() & _INPUT_TABLES.keys()
    )
    inputs = {
        param: get_star_table(lake, _INPUT_TABLES[param]).read()
        for param in table_params
    }
    return publish(lake, name, build_mart(**inputs, **options))
