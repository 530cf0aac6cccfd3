"""Gold layer: publish the star schema from the stored silver tables."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame

from claimsflow import schemas
from claimsflow.functions.dates import month_key
from claimsflow.jobs.naming import register_gold_views
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.dedupe import drop_copies
from claimsflow.operators.diff import diff_rows
from claimsflow.operators.history import current_rows
from claimsflow.operators.joins import key_bytes_sql
from claimsflow.operators.sieve import KeySet
from claimsflow.plans.star import build_dim_date, build_fact
from claimsflow.session import checkpoint_with_metrics, run_concurrently
from claimsflow.sources.rewrite import PartitionRewrite, upsert
from claimsflow.sources.table import Table

log = logging.getLogger(__name__)

# Star schema table name -> (key column, schema).
STAR_TABLES = {
    "fact_fills": ("fill_id", schemas.FACT_FILLS),
    "dim_date": ("date_key", schemas.DATES),
    "dim_patient": ("patient_id", schemas.PATIENT_HISTORY),
    "dim_patient_current": ("patient_id", schemas.PATIENT_HISTORY),
    "dim_prescriber": ("prescriber_id", schemas.PRESCRIBERS),
    "dim_pharmacy": ("pharmacy_id", schemas.PHARMACIES),
    "dim_plan": ("plan_id", schemas.HEALTH_PLANS),
    "dim_drug": ("ndc", schemas.DRUGS),
    "drug_labels": ("ndc", schemas.LABELS),
}

# Gold tables copied unchanged from silver, mapped to the silver table (named after its entity).
SILVER_SOURCES = {
    "dim_patient": "patients",
    "dim_prescriber": "prescribers",
    "dim_pharmacy": "pharmacies",
    "dim_plan": "health_plans",
    "dim_drug": "drugs",
    "drug_labels": "drug_labels",
}


class MissingSilverError(FileNotFoundError):
    """Raised when building gold would lose data because a silver table is missing."""


def get_star_table(lake: Lakehouse, name: str) -> Table:
    """Return the gold table for a name in ``STAR_TABLES``."""
    _, table_schema = STAR_TABLES[name]
    return (
        lake.fact_fills
        if name == "fact_fills"
        else lake.table("gold", name, table_schema)
    )


def publish(lake: Lakehouse, name: str, df: DataFrame) -> Table:
    """Overwrite a gold mart or report, including its schema."""
    table = lake.table("gold", name, df.schema)
    log.info(
        "Published %s: %d rows", name, table.overwrite(df, replace_schema=True)["rows"]
    )
    register_gold_views(lake, {name: lake.table("gold", name)})
    return table


def publish_fact(lake: Lakehouse, fact_df: DataFrame) -> int:
    """Overwrite the gold fact table, including its schema, and return the row count."""
    with lake.fact_fills.bulk_write(_with_month_key(fact_df)) as (table, df):
        return table.overwrite(df, replace_schema=True)["rows"]


def read_clean_fills(lake: Lakehouse) -> DataFrame:
    """Read the clean fills from silver, excluding storage-only columns."""
    return lake.clean_fills.read_or_empty().selectExpr(*schemas.CLEAN_FILLS.names)


def build_gold(lake: Lakehouse) -> dict[str, int]:
    """Overwrite all nine star schema tables, excluding quarantined fills, and return row counts.

    Fails before writing if the silver drugs table, which supplies each fill's drug class, is
    missing, or if a missing silver table would empty a populated gold table. Any other table that
    has never been loaded is published empty.
    """
    _require_silver(lake)
    fills = read_clean_fills(lake)
    dimensions = {name: _read_silver_source(lake, name) for name in SILVER_SOURCES}
    dimensions["dim_patient_current"] = current_rows(dimensions["dim_patient"])
    dimensions["dim_date"] = build_dim_date(fills)

    def write_table(name: str) -> int:
        if name == "fact_fills":
            return publish_fact(lake, build_fact(fills, dimensions["dim_drug"]))
        return get_star_table(lake, name).overwrite(
            dimensions[name], replace_schema=True
        )["rows"]

    rows_written = run_concurrently(
        lake.spark, [partial(write_table, name) for name in STAR_TABLES]
    )
    register_gold_views(
        lake, {name: get_star_table(lake, name) for name in STAR_TABLES}
    )
    row_counts = dict(zip(STAR_TABLES, rows_written))
    log.info("Built gold: %s", row_counts)
    return row_counts


def describe_gold(lake: Lakehouse) -> DataFrame:
    """Return ``table_name``, ``row_count`` and distinct ``key_count`` per star schema table."""
    table_stats = (
        get_star_table(lake, name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS key_count",
        )
        for name, (key, _) in STAR_TABLES.items()
    )
    return reduce(DataFrame.unionByName, table_stats)


def refresh_fact(lake: Lakehouse, drugs: DataFrame) -> DataFrame:
    """Sync the gold fact table with silver, rewriting only month partitions with corrections.

    Returns the applied ``diff_rows`` changes, and raises if the totals still don't reconcile with
    silver. Also refreshes the date dimension if it exists.
    """
    existing_df = lake.fact_fills.read_or_empty()
    expected_df = _with_month_key(build_fact(read_clean_fills(lake), drugs))
    old_partition, new_partition = map(lake.fact_fills.partition_name, ("old", "new"))
    changes, metrics = checkpoint_with_metrics(
        diff_rows(existing_df, expected_df, "fill_id"),
        fills="count(*)",
        months=f"array_union(collect_set({old_partition}), collect_set(IF(old IS NULL, NULL, {new_partition})))",
        entered=f"collect_set({new_partition})",
        size=key_bytes_sql("fill_id"),
    )
    changed_keys = KeySet(changes.select("fill_id"), metrics["size"])
    # An interrupted refresh can leave a fill in two month partitions, duplicating it in the diff.
    new_rows = drop_copies(changes.where("new IS NOT NULL").select("new.*"), "fill_id")
    rows_written = PartitionRewrite(
        lake.fact_fills, metrics["months"], metrics["entered"], changed_keys, new_rows
    ).apply()
    _require_equal_totals(lake)
    _refresh_dim_date(lake)
    log.info(
        "Refreshed %d fills of the fact by writing %d rows",
        metrics["fills"],
        rows_written,
    )
    return changes


def correct_fact(lake: Lakehouse, claims: DataFrame, drugs: DataFrame) -> None:
    """Apply silver ``claims`` to an existing fact table: upsert clean ones and delete the rest.

    Rewrites only month partitions that lose rows. Also refreshes the date dimension if it exists.
    """
    if lake.fact_fills.exists():
        fills = _with_month_key(build_fact(claims, drugs))
        upsert(
            lake.fact_fills,
            fills,
            "fill_id",
            delete_if="status IS DISTINCT FROM 'clean'",
        )
        _refresh_dim_date(lake)


def _refresh_dim_date(lake: Lakehouse) -> None:
    dim_date = get_star_table(lake, "dim_date")
    if dim_date.exists():
        dim_date.overwrite(build_dim_date(lake.fact_fills.read_or_empty()))


def _require_equal_totals(lake: Lakehouse) -> None:
    tasks = [
        table.read_or_empty()
        .selectExpr("count(*) AS fills", "sum(plan_paid_amount) AS paid")
        .first
        for table in (lake.clean_fills, lake.fact_fills)
    ]
    silver_totals, gold_totals = run_concurrently(lake.spark, tasks)
    if silver_totals != gold_totals:
        raise RuntimeError(
            f"The refreshed fact has {gold_totals}, but silver has {silver_totals}."
        )


def _require_silver(lake: Lakehouse) -> None:
    sources = {
        name: lake.table("silver", source) for name, source in SILVER_SOURCES.items()
    }
    for name, silver in {**sources, "fact_fills": lake.silver_fills}.items():
        if not silver.exists():
            if (
                name == "dim_drug"
                or not get_star_table(lake, name).read_or_empty().isEmpty()
            ):
                raise MissingSilverError(
                    f"{name} is built from {silver.path}, which is missing."
                )
            log.warning(
                "%s has never been loaded, so %s will be empty", silver.path, name
            )


def _read_silver_source(lake: Lakehouse, gold_name: str) -> DataFrame:
    _, table_schema = STAR_TABLES[gold_name]
    silver = lake.table("silver", SILVER_SOURCES[gold_name], table_schema)
    return silver.read_or_empty().selectExpr(*table_schema.names)


def _with_month_key(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumn("month_key", month_key("fill_date_parsed"))
