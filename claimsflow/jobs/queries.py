"""Batch jobs that run on a folder of source tables.

Each job builds its tables in a new lakehouse under the session's shared folder, and returns a
result read from the stored tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimsflow.jobs import gold, labels
from claimsflow.jobs.bootstrap import build_silver, cleanse_source
from claimsflow.jobs.history import Scd2Table
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.dedupe import drop_copies
from claimsflow.plans import patients, star
from claimsflow.plans.labels import blend_by_code, blend_by_name
from claimsflow.plans.layers import Layers
from claimsflow.plans.measures import aggregate_measures
from claimsflow.schemas import DRUGS, PATIENT_HISTORY
from claimsflow.serving import SliceRequest, run_slice_requests
from claimsflow.session import create_small_df
from claimsflow.sources.folder import SourceFolder

_PREDEFINED_REQUESTS = {
    "class": SliceRequest({"slice_value": "drug_class"}, {"date.year": 2025}),
    "payer": SliceRequest(
        {"slice_value": "plan.payer"},
        {"date.year": 2025, "date.month": 12, "pharmacy.channel": "mail"},
    ),
    "specialty": SliceRequest(
        {"slice_value": "prescriber.specialty"},
        {"drug.dea_schedule": "II", "patient.gender": "F"},
    ),
    "total": SliceRequest(),
}


def raw_to_class_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw claims through silver and gold, and aggregate the four measures by drug class."""
    lake = Lakehouse.scratch(spark)
    source = SourceFolder(spark, data_dir)
    cleanse_source(lake, source)
    gold.publish_fact(
        lake, star.build_fact(gold.read_clean_fills(lake), source.read("drugs"))
    )
    return aggregate_measures(lake.fact_fills.read(), ["drug_class"])


def cleanse_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean fills table: one typed row per claim with a known prescriber."""
    lake = Lakehouse.scratch(spark)
    cleanse_source(lake, SourceFolder(spark, data_dir))
    return lake.clean_fills.read_or_empty()


def quarantine_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table: claims with a missing or unknown prescriber, and the reason."""
    lake = Lakehouse.scratch(spark)
    cleanse_source(lake, SourceFolder(spark, data_dir))
    return lake.quarantined_fills.read_or_empty()


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold fact table: clean fills enriched with drug class, flags and a date key."""
    lake = Lakehouse.scratch(spark)
    gold.publish_fact(lake, Layers(spark, data_dir).fact)
    return lake.fact_fills.read().drop("month_key")


def build_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, publish the nine gold tables from it, and count their rows and keys."""
    lake = Lakehouse.scratch(spark)
    build_silver(lake, SourceFolder(spark, data_dir))
    gold.build_gold(lake)
    return gold.describe_gold(lake)


def serve_gold_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema once and run the four predefined slice requests against it."""
    lake = Lakehouse.scratch(spark)
    build_silver(lake, SourceFolder(spark, data_dir), labels=False)
    gold.build_gold(lake)
    return run_slice_requests(lake, _PREDEFINED_REQUESTS)


def patient_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 patient history by merging snapshots in chronological order."""
    history = Scd2Table(
        Lakehouse.scratch(spark), "patients", patients.PATIENT_SCD_CONFIG
    )
    merge_counts = history.merge_pending(
        SourceFolder(spark, data_dir).read("patient_snapshots")
    )
    return (
        history.read() if merge_counts else create_small_df(spark, [], PATIENT_HISTORY)
    )


def mask_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish patient snapshots with names truncated to an initial and birth dates masked."""
    masked_df = patients.mask_patients(
        SourceFolder(spark, data_dir).read("patient_snapshots")
    )
    deduplicated_df = drop_copies(masked_df, "patient_id", "snapshot_at")
    return gold.publish(
        Lakehouse.scratch(spark), "patients_masked", deduplicated_df
    ).read()


def ingest_label_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze label table from the flattened records of every successful pull."""
    lake = Lakehouse.scratch(spark)
    labels.ingest_labels(lake, SourceFolder(spark, data_dir).read("label_pages"))
    return labels.get_bronze_labels_table(lake).read()


def latest_drug_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver label table: the most recently ingested label per drug code."""
    lake = Lakehouse.scratch(spark)
    labels.load_labels(lake, SourceFolder(spark, data_dir).read("label_pages"))
    return labels.get_silver_labels_table(lake).read()


def drug_mart_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drug mart by joining drugs to labels on drug code."""
    return _build_drug_mart(spark, data_dir, blend_by_code)


def drug_mart_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drug mart by joining drugs to labels on generic name."""
    return _build_drug_mart(spark, data_dir, blend_by_name)


def _build_drug_mart(
    spark: SparkSession,
    data_dir: str,
    blend: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    layers = Layers(spark, data_dir)
    mart_df = blend(layers.drugs, layers.labels)
    return gold.publish(Lakehouse.scratch(spark), "drug_reference_mart", mart_df).read()
