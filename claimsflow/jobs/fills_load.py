"""Incremental claims load: ingest new files to bronze, update silver, then advance the watermark."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from claimsflow.functions.dates import from_micros
from claimsflow.jobs.run_log import RunRecord, logged
from claimsflow.jobs.silver_fills import (
    SilverCounts,
    count_silver,
    merge_into_silver,
    rebuild_silver,
)
from claimsflow.jobs.watermarks import advance_watermark, register_entity
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.joins import lookup
from claimsflow.sources.landing import LandingFolder
from claimsflow.sources.table import Table

log = logging.getLogger(__name__)

JOB_NAME = "load_fills"
ENTITY = "fills_raw"


@dataclass(frozen=True)
class Landed:
    """Summary of one ingestion from the landing folder into bronze."""

    load_id: str
    drops_loaded: int
    rows_appended: int
    latest_file_time: datetime | None


@dataclass(frozen=True)
class LoadReport:
    """The outcome of one successful run."""

    landed: Landed
    silver: SilverCounts
    watermark: datetime


def load_fills(
    lake: Lakehouse,
    landing: LandingFolder,
    drugs: Table,
    prescribers: Table,
    run: RunRecord | None = None,
) -> LoadReport:
    """Run the incremental load and record it in the run log. Safe to retry after any failure.

    A late-arriving file with a modification time at or before the watermark is never loaded. If
    that can happen, use ``streaming.claim_files.load_fill_drops``, which tracks files by name.
    """
    with logged(lake.run_log, run or RunRecord(JOB_NAME, ENTITY)) as run_record:
        watermark = register_entity(lake.watermarks, ENTITY)
        landed = land_new_files(lake.bronze_fills, landing, watermark)
        silver_counts = _refresh_silver(lake, landed, drugs.read(), prescribers.read())
        watermark = advance_watermark(lake.watermarks, ENTITY, landed.latest_file_time)
        run_record.rows_processed = silver_counts.rows_processed
    return LoadReport(landed, silver_counts, watermark)


def land_new_files(
    bronze: Table, landing: LandingFolder, watermark: datetime
) -> Landed:
    """Append each file modified after ``watermark`` to bronze exactly once.

    Attempts with the same watermark share a partition, which retries check to skip loaded files.
    Each file is loaded atomically, because a single task copies it to a single output file.
    """
    load_id = f"after-{watermark:%Y%m%dT%H%M%S.%f}"
    loaded_files = _read_load_rows(bronze, load_id).selectExpr(
        "source_file", "modified_at", "true AS is_done"
    )
    listing = lookup(
        landing.listing(watermark),
        loaded_files.distinct(),
        "source_file",
        "modified_at",
    )
    # Only this run's file metadata is collected. A single listing determines both the input files
    # and the next watermark, so a file that arrives mid-run is deferred to the next run.
    files = listing.withColumn("modified_at", unix_micros("modified_at")).collect()
    pending_files = [file for file in files if not file.is_done]
    rows_appended = 0
    if pending_files:
        raw_df = landing.read(file.source_file for file in pending_files)
        rows_appended = bronze.append(raw_df.withColumn("load_id", lit(load_id)))[
            "rows"
        ]
    landed = Landed(
        load_id,
        drops_loaded=len({file.drop_name for file in pending_files}),
        rows_appended=rows_appended,
        latest_file_time=max(
            (from_micros(file.modified_at) for file in files), default=None
        ),
    )
    log.info("Landed claim files: %s", landed)
    return landed


def _refresh_silver(
    lake: Lakehouse, landed: Landed, drugs: DataFrame, prescribers: DataFrame
) -> SilverCounts:
    if lake.mergeable and lake.silver_fills.exists():
        merge_into_silver(
            lake, _read_load_rows(lake.bronze_fills, landed.load_id), drugs, prescribers
        )
        return count_silver(lake)
    return rebuild_silver(lake, lake.bronze_fills.read_or_empty(), drugs, prescribers)


def _read_load_rows(bronze: Table, load_id: str) -> DataFrame:
    return bronze.read_or_empty().where(col("load_id") == load_id)
