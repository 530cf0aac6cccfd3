"""Roll back a mistakenly loaded claim drop from bronze, silver and gold."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.jobs.gold import correct_fact
from claimsflow.jobs.silver_fills import to_silver_rows, correct_silver
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.joins import key_bytes_sql, lookup
from claimsflow.operators.sieve import KeySet
from claimsflow.plans.fills import blank_to_null, keep_latest_fills
from claimsflow.session import checkpoint_with_metrics, checkpoint, run_concurrently

log = logging.getLogger(__name__)


def withdraw_drop(
    lake: Lakehouse, drop_name: str, drugs: DataFrame, prescribers: DataFrame
) -> DataFrame:
    """Roll back a drop and return a report with one row for each claim it contained.

    A claim is ``removed`` if no other drop has it, ``reverted`` if another version becomes current,
    and otherwise ``unchanged``. The report includes ``rows_removed`` and the old and new plan
    payment and disposition (``clean`` or ``quarantined``). It is empty if the drop isn't in bronze.

    Only the drop's claims are shuffled, and only the partitions that contain them are rewritten.
    Bronze is updated last, so a retry after a failure still finds the drop and completes.
    Published marts are not modified, and live measures are recomputed by their next batch.
    """
    bronze = lake.bronze_fills
    raw = bronze.read_or_empty().withColumn(
        "withdrawn", col("drop_name").eqNullSafe(drop_name)
    )
    claim_aggs = aliased_exprs(
        rows_removed="count(*)", loads=f"collect_set({bronze.partition_name()})"
    )
    claims, drop_metrics = checkpoint_with_metrics(
        raw.where("withdrawn")
        .groupBy(*aliased_exprs(fill_id="nullif(fill_id, '')"))
        .agg(*claim_aggs),
        loads="array_distinct(flatten(collect_set(loads)))",
        size=key_bytes_sql("fill_id"),
    )
    affected_ids = KeySet(claims.select("fill_id"), drop_metrics["size"])
    versions = checkpoint(affected_ids.rows_in(blank_to_null(raw, ["withdrawn"])))

    def get_latest_versions(candidates: DataFrame, alias: str) -> DataFrame:
        # Ties prefer an exact duplicate from another drop, so a withdrawn result is always a change.
        latest = keep_latest_fills(candidates, last_ties=["withdrawn"])
        validated = to_silver_rows(lake, latest, drugs, prescribers)
        return validated.select(
            "fill_id", struct(*validated.drop("fill_id").columns).alias(alias)
        )

    for alias, candidates in {
        "old": versions,
        "new": versions.where("NOT withdrawn"),
    }.items():
        claims = lookup(
            claims, get_latest_versions(candidates, alias), "fill_id", match_nulls=True
        )
    claims, change_metrics = checkpoint_with_metrics(
        claims, changed="count_if(old.withdrawn)"
    )

    if change_metrics["changed"]:
        corrections = claims.where("old.withdrawn").select("fill_id", "new.*")
        update_silver = partial(correct_silver, lake, corrections)
        update_gold = partial(correct_fact, lake, corrections, drugs)
        run_concurrently(lake.spark, [update_silver, update_gold])
    if drop_metrics["loads"]:
        remaining = raw.where(bronze.in_partitions(drop_metrics["loads"])).where(
            "NOT withdrawn"
        )
        bronze.replace_named(remaining.drop("withdrawn"), drop_metrics["loads"])
    log.info(
        "Withdrew %s, which changed %d claims", drop_name, change_metrics["changed"]
    )
    return _build_withdrawal_report(claims)


def _build_withdrawal_report(claims: DataFrame) -> DataFrame:
    return claims.selectExpr(
        "fill_id",
        "rows_removed",
        """CASE WHEN new IS NULL THEN 'removed'
                WHEN old.withdrawn THEN 'reverted'
                ELSE 'unchanged' END AS outcome""",
        "old.status AS old_disposition",
        "new.status AS new_disposition",
        "old.plan_paid_amount AS old_plan_paid",
        "new.plan_paid_amount AS new_plan_paid",
    )
