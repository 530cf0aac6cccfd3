"""Entry points that run each mart query against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from claimsflow.jobs.gold import publish
from claimsflow.lakehouse import Lakehouse
from claimsflow.marts import adherence, claims, costs, drug_use, networks, opioids
from claimsflow.plans.layers import Layers


def opioid_utilization_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with opioid fills, flagging those with multiple prescribers or pharmacies."""
    return opioids.opioid_utilization_review(Layers(spark, data_dir).fact)


def opioid_rolling_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the opioid utilization review over a rolling 90-day window."""
    return opioids.opioid_rolling_review(Layers(spark, data_dir).fact)


def opioid_sedative_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with overlapping opioid and benzodiazepine supply."""
    return opioids.opioid_sedative_overlap(Layers(spark, data_dir).fact)


def early_controlled_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find controlled substances refilled well before the previous supply should run out."""
    layers = Layers(spark, data_dir)
    return opioids.early_controlled_refills(layers.fact, layers.drugs)


def prescriber_opioid_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prescribers within each specialty by their share of opioid fills."""
    layers = Layers(spark, data_dir)
    return opioids.prescriber_opioid_peers(layers.fact, layers.prescribers)


def opioid_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of patients and prescribers linked by opioid fills."""
    return networks.opioid_network_groups(Layers(spark, data_dir).fact)


def opioid_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prescribers by propagating risk from flagged patients through the opioid graph."""
    return networks.opioid_risk_propagation(Layers(spark, data_dir).fact)


def refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refill gaps for statins and antidiabetics."""
    return adherence.refill_gaps(Layers(spark, data_dir).fact)


def adherence_days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's yearly proportion of days covered for statins and antidiabetics."""
    return adherence.adherence_days_covered(Layers(spark, data_dir).fact)


def therapy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of continuous therapy per patient and drug class."""
    return adherence.therapy_episodes(Layers(spark, data_dir).fact)


def plan_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per payer and the month-over-month change."""
    layers = Layers(spark, data_dir)
    return costs.plan_cost_trend(layers.fills, layers.plans)


def top_drugs_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drugs by spend for each payer and year."""
    layers = Layers(spark, data_dir)
    return costs.top_drugs_by_payer(layers.fills, layers.plans, layers.drugs)


def spend_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each drug class's year-over-year spend change into volume, price and mix."""
    return costs.spend_change_causes(Layers(spark, data_dir).fact)


def generic_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's savings if brand fills had used the cheapest equivalent generic."""
    layers = Layers(spark, data_dir)
    return costs.generic_savings(layers.fills, layers.drugs)


def member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's per member per month (PMPM) cost."""
    layers = Layers(spark, data_dir)
    return costs.member_month_cost(layers.fills, layers.history)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of plan payments per drug class and channel."""
    return costs.approx_cost_quantiles(Layers(spark, data_dir).fact)


def reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each reject code per pharmacy and plan."""
    return claims.reject_rate(Layers(spark, data_dir).fills)


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of claims ingested, by fill month and months of lag."""
    return claims.claim_lag_triangle(Layers(spark, data_dir).fills)


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid claims with the same patient, drug and day but different claim ids."""
    return claims.duplicate_billing(Layers(spark, data_dir).fills)


def coverage_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's yearly spend on patients who were on another plan at fill time."""
    layers = Layers(spark, data_dir)
    return claims.coverage_mismatches(layers.fills, layers.history)


def claim_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 paid claims per pharmacy, with sampling weights."""
    return claims.claim_audit_sample(Layers(spark, data_dir).fills)


def generic_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and overall generic dispensing rate for each drug class."""
    return drug_use.generic_rate_trend(Layers(spark, data_dir).fact)


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per drug class and period from stored monthly sketches."""
    sketches = drug_use.patient_sketches(Layers(spark, data_dir).fact)
    sketch_table = publish(Lakehouse.scratch(spark), "patient_sketches", sketches)
    return drug_use.estimate_patient_reach(sketch_table.read())


def co_dispensed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of drug classes frequently dispensed to a patient in the same month."""
    return drug_use.co_dispensed_classes(Layers(spark, data_dir).fact)
