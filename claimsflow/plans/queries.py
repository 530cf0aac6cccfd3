"""Claims model queries that run directly on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from claimsflow.operators.history import START_COLUMN, classify_snapshots, current_rows
from claimsflow.plans import labels, measures, patients, star
from claimsflow.plans.layers import Layers
from claimsflow.schemas import PATIENTS
from claimsflow.sources.folder import SourceFolder


def detect_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each patient snapshot row as new, changed or unchanged, and include its row hash."""
    snapshots = SourceFolder(spark, data_dir).read("patient_snapshots")
    scd_config = patients.PATIENT_SCD_CONFIG
    projected = snapshots.select(scd_config.key, scd_config.time, *scd_config.tracked)
    changes = classify_snapshots(projected, scd_config)
    return changes.select("patient_id", "snapshot_at", "change_type", "_row_hash")


def patient_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, new, changed, unchanged, inserted and absent counts per patient snapshot."""
    return patients.snapshot_metrics(
        SourceFolder(spark, data_dir).read("patient_snapshots")
    )


def current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every patient that appears in any snapshot."""
    return current_rows(Layers(spark, data_dir).history).select(
        *PATIENTS.names, START_COLUMN
    )


def plan_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every plan change in the patient history."""
    return patients.plan_change_history(Layers(spark, data_dir).history)


def fills_as_of_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean fill to the patient version in effect as of the fill date."""
    layers = Layers(spark, data_dir)
    return patients.fills_as_of_patient(layers.fills, layers.history)


def label_pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end offset and success status of each pull from the label service."""
    return labels.evaluate_pulls(SourceFolder(spark, data_dir).read("label_pages"))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct dates of clean fills."""
    return star.build_dim_date(Layers(spark, data_dir).fills)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fill with its patient, prescriber, pharmacy, plan, drug and date attributes."""
    select_exprs = (
        "fill_id",
        "plan_paid_amount",
        "patient.gender AS patient_gender",
        "patient.state AS patient_state",
        "prescriber.specialty AS prescriber_specialty",
        "prescriber.state AS prescriber_state",
        "pharmacy.channel AS pharmacy_channel",
        "pharmacy.state AS pharmacy_state",
        "plan.payer",
        "plan.plan_type",
        "drug.generic_name",
        "drug.strength",
        "date.year",
        "date.month",
        "date.day_of_week",
    )
    layers = Layers(spark, data_dir)
    return star.star_join(
        layers.fills, layers.dimensions, used_in=select_exprs
    ).selectExpr(*select_exprs)


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the 2025 retail pharmacy measures by patient state, specialty and plan type."""
    layers = Layers(spark, data_dir)
    return measures.slice_measures(
        layers.fact,
        layers.dimensions,
        by={
            "patient_state": "patient.state",
            "prescriber_specialty": "prescriber.specialty",
            "plan_type": "plan.plan_type",
        },
        where={"date.year": 2025, "pharmacy.channel": "retail"},
    )


def measure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures by payer, drug class and year, with all subtotals and a grand total."""
    layers = Layers(spark, data_dir)
    return measures.measure_subtotals(
        star.star_join(layers.fact, {"plan": layers.plans}),
        by={"payer": "plan.payer", "drug_class": "drug_class", "year": "date.year"},
    )
