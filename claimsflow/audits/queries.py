"""Audit queries that run against a folder of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsflow.audits import dimensions, events, loads, raw_claims, reconcile
from claimsflow.jobs import gold
from claimsflow.jobs.bootstrap import cleanse_source, import_claims
from claimsflow.lakehouse import Lakehouse
from claimsflow.plans.fills import dedupe_fills
from claimsflow.plans.layers import Layers
from claimsflow.plans.star import build_fact
from claimsflow.session import run_concurrently
from claimsflow.sources.folder import SourceFolder

# Maps each foreign key of a claim to the source table it references.
_KEY_TABLES = {
    "patient_id": "patient_snapshots",
    "prescriber_id": "prescribers",
    "pharmacy_id": "pharmacies",
    "plan_id": "health_plans",
    "ndc": "drugs",
}


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claims into bronze, silver and gold, and reconcile the layers."""
    lake = Lakehouse.scratch(spark)
    source = SourceFolder(spark, data_dir)

    def build_silver_and_gold() -> None:
        cleanse_source(lake, source)
        gold.publish_fact(
            lake, build_fact(gold.read_clean_fills(lake), source.read("drugs"))
        )

    run_concurrently(
        spark, [build_silver_and_gold, partial(import_claims, lake, source)]
    )
    return reconcile.reconcile_layers(lake, source.read("prescribers"))


def raw_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known data quality faults in the raw claims, by drop and feed."""
    read = SourceFolder(spark, data_dir).read
    return raw_claims.raw_fault_profile(read("fills_raw"), read("prescribers"))


def resubmitted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims and the paid amount that deduplication removes."""
    return raw_claims.resubmitted_claims(
        SourceFolder(spark, data_dir).read("fills_raw")
    )


def claim_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claim corrections with the changed fields and the change in paid amount."""
    return raw_claims.claim_corrections(SourceFolder(spark, data_dir).read("fills_raw"))


def fill_date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's fill date formats and count unparseable values."""
    return raw_claims.fill_date_spellings(
        SourceFolder(spark, data_dir).read("fills_raw")
    )


def drug_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug codes with conflicting attributes and count the affected fills."""
    layers = Layers(spark, data_dir)
    return dimensions.audit_dimension_conflicts(
        layers.source.read("drugs"), "ndc", layers.fills
    )


def masking_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients per snapshot who remain re-identifiable after masking."""
    return dimensions.masking_exposure(
        SourceFolder(spark, data_dir).read("patient_snapshots")
    )


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphan keys and join fan-out between the claims and each dimension."""
    read = SourceFolder(spark, data_dir).read
    tables = {key: read(name) for key, name in _KEY_TABLES.items()}
    return raw_claims.star_key_audit(dedupe_fills(read("fills_raw")), tables)


def missed_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late drops that a modification-time watermark skips, and count lost claims."""
    read = SourceFolder(spark, data_dir).read
    return loads.missed_drop_audit(read("fill_drops"), read("fills_raw"))


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, volume, last success and longest failure streak per job and entity."""
    return loads.run_log_health(SourceFolder(spark, data_dir).read("run_log"))


def event_claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's latest streamed decision with the claim files."""
    layers = Layers(spark, data_dir)
    messages = layers.source.read("pos_messages")
    return events.event_claim_reconciliation(messages, layers.screened_fills)


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields observed in the event stream and when each was first and last seen."""
    return events.event_schema_drift(SourceFolder(spark, data_dir).read("pos_messages"))
