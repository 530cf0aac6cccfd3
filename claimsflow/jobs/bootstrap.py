"""Initial load of a lakehouse from a folder containing an export of every source."""

from functools import partial

from pyspark.sql import DataFrame

from claimsflow.jobs.dimensions import refresh_dimension, refresh_linked_dimension
from claimsflow.jobs.gold import build_gold
from claimsflow.jobs.history import Scd2Table
from claimsflow.jobs.labels import load_labels
from claimsflow.jobs.naming import register_silver_views
from claimsflow.jobs.silver_fills import SilverCounts, rebuild_silver
from claimsflow.lakehouse import Lakehouse
from claimsflow.plans.patients import PATIENT_SCD_CONFIG
from claimsflow.session import run_concurrently
from claimsflow.sources.folder import SourceFolder


def import_claims(lake: Lakehouse, source: SourceFolder) -> int:
    """Load raw claims into bronze, overwriting any previous import, and return the row count."""
    raw_fills = source.read("fills_raw").selectExpr(
        "*",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_path AS source_file",
        "'import' AS load_id",
    )
    return lake.bronze_fills.replace_partitions(raw_fills, {"load_id": ["import"]})[
        "rows"
    ]


def cleanse_source(
    lake: Lakehouse, source: SourceFolder, claims: DataFrame | None = None
) -> SilverCounts:
    """Rebuild the clean and quarantine tables from raw ``claims`` (default: ``fills_raw``)."""
    raw_fills = source.read("fills_raw") if claims is None else claims
    return rebuild_silver(
        lake, raw_fills, source.read("drugs"), source.read("prescribers")
    )


def build_silver(
    lake: Lakehouse,
    source: SourceFolder,
    claims: DataFrame | None = None,
    labels: bool = True,
) -> None:
    """Rebuild every silver table from a folder of source tables.

    Pass ``claims`` to override the folder's raw claims. Set ``labels=False`` to skip the label
    load, which no measure depends on.
    """
    patient_history = Scd2Table(lake, "patients", PATIENT_SCD_CONFIG)
    label_tasks = (
        [partial(load_labels, lake, source.read("label_pages"))] if labels else []
    )
    tasks = [
        partial(cleanse_source, lake, source, claims),
        *label_tasks,
        partial(patient_history.rebuild, source.read("patient_snapshots")),
        partial(
            refresh_linked_dimension, lake, source.location("drugs"), "ndc", "drugs"
        ),
        partial(refresh_dimension, lake, source, "prescribers", "prescriber_id"),
        partial(refresh_dimension, lake, source, "pharmacies", "pharmacy_id"),
        partial(refresh_dimension, lake, source, "health_plans", "plan_id"),
    ]
    run_concurrently(lake.spark, tasks)
    register_silver_views(lake)


def build_lakehouse(lake: Lakehouse, source: SourceFolder) -> None:
    """Populate bronze, silver and gold as the baseline for incremental loads."""
    tasks = [partial(step, lake, source) for step in (build_silver, import_claims)]
    run_concurrently(lake.spark, tasks)
    build_gold(lake)
