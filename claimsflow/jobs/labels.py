"""Drug label load: ingest paginated API responses to bronze and the latest labels to silver."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimsflow.jobs.dimensions import LayerCounts
from claimsflow.lakehouse import Lakehouse
from claimsflow.plans.labels import flatten_labels, evaluate_pulls, latest_labels
from claimsflow.schemas import LABELS, LANDED_LABELS
from claimsflow.sources.paged_service import PaginationConfig
from claimsflow.sources.table import Table

log = logging.getLogger(__name__)

LABEL_TABLE = "drug_labels"


@dataclass(frozen=True)
class IngestCounts:
    """Counts of evaluated pulls, failed pulls, and labels in bronze after ingestion."""

    pulls: int
    failed_pulls: int
    labels: int


def get_bronze_labels_table(lake: Lakehouse, name: str = LABEL_TABLE) -> Table:
    """Return the bronze table, which holds each raw label and its position in the pull."""
    return lake.table("bronze", name, LANDED_LABELS)


def get_silver_labels_table(lake: Lakehouse, name: str = LABEL_TABLE) -> Table:
    """Return the silver table, which holds the latest label for each drug code."""
    return lake.table("silver", name, LABELS)


def ingest_labels(
    lake: Lakehouse,
    pages: DataFrame,
    paging: PaginationConfig = PaginationConfig(),
    name: str = LABEL_TABLE,
) -> IngestCounts:
    """Overwrite the bronze table with the labels from the successful pulls in ``pages``.

    ``pages`` holds recorded API responses or live ones from ``sources.paged_service.pull_pages``.
    Each pull's result is written to the control table ``NAME_pulls``. If no pull succeeded, bronze
    is left unchanged so that a service outage doesn't erase the labels.
    """
    pull_results = evaluate_pulls(pages, paging)
    pulls_table = lake.table("control", f"{name}_pulls", pull_results.schema)
    pull_metrics = pulls_table.overwrite(
        pull_results, replace_schema=True, tally={"failed": "NOT succeeded"}
    )
    total = pull_metrics["rows"]
    failed = pull_metrics["failed"]
    if failed:
        log.warning(
            "%d of %d label pulls failed; see %s", failed, total, pulls_table.path
        )
    bronze = get_bronze_labels_table(lake, name)
    if failed == total and bronze.exists():
        return IngestCounts(total, failed, bronze.read().count())
    write_metrics = bronze.overwrite(flatten_labels(pages, pulls_table.read(), paging))
    return IngestCounts(total, failed, write_metrics["rows"])


def load_labels(
    lake: Lakehouse,
    pages: DataFrame,
    paging: PaginationConfig = PaginationConfig(),
    name: str = LABEL_TABLE,
    key: str = "ndc",
    sink: str | None = None,
) -> LayerCounts:
    """Ingest ``pages`` into the bronze table ``sink`` and update the silver table ``name``.

    New labels are merged with existing ones, so a code absent from these pulls keeps its label.
    """
    ingest_counts = ingest_labels(lake, pages, paging, sink or name)
    candidates_df = get_bronze_labels_table(lake, sink or name).read()
    silver = get_silver_labels_table(lake, name)
    if silver.exists():
        candidates_df = candidates_df.unionByName(
            silver.read(), allowMissingColumns=True
        )
    counts = LayerCounts(
        ingest_counts.labels,
        silver.overwrite(latest_labels(candidates_df, key))["rows"],
    )
    log.info("Refreshed %s: %s", name, counts)
    return counts
