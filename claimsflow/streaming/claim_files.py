"""Streaming ingestion of claim files into bronze and silver, with incrementally updated measures.

Both jobs merge into silver, so they require a mergeable lakehouse, and only one of them may run
against it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from claimsflow.functions.dates import utc_month
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.jobs.silver_fills import MergePlan, plan_merge
from claimsflow.lakehouse import Lakehouse
from claimsflow.plans.star import build_fact
from claimsflow.schemas import DATE, DOUBLE, LONG, MONEY_TOTAL, RAW_FILLS, TEXT, schema
from claimsflow.sources.table import Table
from claimsflow.streaming.runner import for_each_batch
from claimsflow.streaming.sinks import RunningTotalsSink

# Each fill's contribution to the totals. Counting non-null amounts distinguishes a NULL sum from 0.
_CONTRIBUTIONS = {
    "total_fills": "1",
    "opioid_fills": "IF(is_opioid, 1, 0)",
    "generic_fills": "IF(is_generic, 1, 0)",
    "amounts": "IF(plan_paid_amount IS NULL, 0, 1)",
    "paid": "coalesce(plan_paid_amount, 0)",
}

# The four measures by drug class and month, as of the latest micro-batch.
CLASS_MEASURES = RunningTotalsSink(
    "gold",
    "class_measures",
    schema(
        drug_class=TEXT,
        fill_month=DATE,
        total_fills=LONG,
        total_plan_paid=MONEY_TOTAL,
        opioid_fills=LONG,
        generic_dispensing_rate=DOUBLE,
    ),
    keys=["drug_class", "fill_month"],
    combine={
        **{name: f"sum({name})" for name in _CONTRIBUTIONS},
        "paid": "cast(sum(paid) AS decimal(20, 2))",
    },
    derive={
        "total_plan_paid": "IF(amounts > 0, paid, NULL)",
        "generic_dispensing_rate": "try_divide(generic_fills, total_fills)",
    },
    workings=schema(generic_fills=LONG, amounts=LONG, paid=MONEY_TOTAL),
    visible="total_fills > 0",
)


def load_fill_drops(
    lake: Lakehouse,
    claims: DataFrame,
    drugs: Table,
    prescribers: Table,
    keep_measures: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append each file from ``LandingFolder.stream`` to bronze once, and merge it into silver.

    With ``keep_measures``, also update ``CLASS_MEASURES`` as ``track_class_measures`` does.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        bronze = lake.bronze_fills
        bronze_df = batch_df.withColumn("load_id", lit(load_id))
        bronze.replace_named(bronze_df, [f"load_id={load_id}"])
        raw_df = Table(lake.spark, f"{bronze.path}/load_id={load_id}", RAW_FILLS).read()
        _merge(lake, raw_df, batch_id, drugs.read(), prescribers.read(), keep_measures)

    return for_each_batch(
        claims, process_batch, lake.progress_folder("fill_drops"), every
    )


def track_class_measures(
    lake: Lakehouse,
    claims: DataFrame,
    drugs: Table,
    prescribers: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``CLASS_MEASURES`` from any stream of raw claims.

    Each micro-batch is staged as Parquet because the merge reads it several times, mostly for IDs.
    """
    staging_table = lake.table("landing", "latest_claims", RAW_FILLS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.overwrite(batch_df.select(RAW_FILLS.names), replace_schema=True)
        _merge(
            lake,
            staging_table.read(),
            batch_id,
            drugs.read(),
            prescribers.read(),
            keep_measures=True,
        )

    return for_each_batch(
        claims, process_batch, lake.progress_folder("class_measures"), every
    )


def _merge(
    lake: Lakehouse,
    raw_df: DataFrame,
    batch_id: int,
    drugs: DataFrame,
    prescribers: DataFrame,
    keep_measures: bool,
) -> None:
    merge_plan = plan_merge(lake, raw_df, drugs, prescribers, measured=keep_measures)
    # Update measures first: once silver has changed, a retried batch can't tell what it replaced.
    if keep_measures:
        _update_measures(merge_plan, drugs, batch_id)
    merge_plan.apply()


def _update_measures(merge_plan: MergePlan, drugs: DataFrame, batch_id: int) -> None:
    """Add the merge's inserted rows to the totals and subtract the rows it replaces.

    This requires totals that are in sync with silver and the drugs table. Otherwise they are
    recomputed from all of silver.
    """
    lake = merge_plan.lake
    signed_df = merge_plan.rewrite.added.selectExpr("*", "1 AS sign")
    signed_df = signed_df.unionByName(merge_plan.removed.selectExpr("*", "-1 AS sign"))
    write_totals = CLASS_MEASURES.add
    if merge_plan.new_basis or batch_id == 0:
        existing_df = lake.silver_fills.read_or_empty().selectExpr("*", "1 AS sign")
        signed_df = signed_df.unionByName(existing_df)
        write_totals = CLASS_MEASURES.reset
    contributions = build_fact(signed_df.where("status = 'clean'"), drugs).select(
        "drug_class",
        utc_month("fill_date_parsed").alias("fill_month"),
        "month_key",
        *aliased_exprs(
            **{name: f"sign * {expr}" for name, expr in _CONTRIBUTIONS.items()}
        ),
    )
    grouped = contributions.groupBy(*CLASS_MEASURES.keys, "month_key")
    write_totals(lake, grouped.agg(*aliased_exprs(**CLASS_MEASURES.combine)), batch_id)
