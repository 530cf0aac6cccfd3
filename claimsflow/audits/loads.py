"""Audits of load completeness and job health."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.operators.joins import lookup
from claimsflow.operators.sequence import with_preceding_max, with_preceding_sum

_JOB_KEY_COLUMNS = ("job_name", "entity_name")
_RUN_ORDER = ("run_timestamp", "run_id", "lacks_status", "status")


def missed_drop_audit(drops: DataFrame, raw_fills: DataFrame) -> DataFrame:
    """Flag drops that a modification-time watermark permanently skips, and count lost claims.

    A drop is missed if an earlier arrival has the same or a later modification time.
    """
    arrivals = drops.groupBy("arrived_at").agg(
        *aliased_exprs(newest="max(modified_at)")
    )
    watermarks = with_preceding_max(arrivals, [], ["arrived_at"], "newest", "watermark")
    drop_statuses = lookup(drops, watermarks, "arrived_at").selectExpr(
        "drop_name", "(modified_at <= watermark) IS TRUE AS missed"
    )
    claims_by_drop = raw_fills.groupBy("fill_id", "drop_name").agg(
        *aliased_exprs(copies="count(*)")
    )
    # Duplicates are already aggregated, so the window sees one row per claim and drop.
    is_lost = expr("bool_and(missed) OVER (PARTITION BY fill_id)")
    drop_counts = (
        lookup(claims_by_drop, drop_statuses, "drop_name", must_match=True)
        .withColumn("is_lost", is_lost)
        .groupBy("drop_name")
        .agg(
            *aliased_exprs(
                raw_rows="sum(copies)",
                distinct_fills="count(*)",
                lost_fills="count_if(is_lost)",
            )
        )
    )
    return lookup(drop_statuses, drop_counts, "drop_name").fillna(0)


def audit_claim_dispositions(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each loaded claim's disposition, deduplicated silver values and bronze row count."""
    dispositions = silver.selectExpr(
        "fill_id",
        "coalesce(quarantine_reason, 'clean') AS disposition",
        "fill_date_parsed",
        "days_supply",
        "drug_name",
        "plan_paid_amount",
    )
    bronze_counts = bronze.groupBy("fill_id").agg(
        *aliased_exprs(bronze_rows="count(*)")
    )
    return lookup(dispositions, bronze_counts, "fill_id", match_nulls=True)


def run_log_health(run_log: DataFrame) -> DataFrame:
    """Summarize runs, failures, volume, last success and longest failure streak per job and entity.

    Streaks use gaps and islands: failures are grouped by the count of preceding non-failed runs.
    """
    run_stats = (
        run_log.distinct()
        .withColumn("lacks_status", isnull("status"))
        .groupBy(*_JOB_KEY_COLUMNS, *_RUN_ORDER)
        .agg(
            *aliased_exprs(
                runs="count(*)",
                processed="sum(rows_processed)",
                ends_streak="IF(status = 'failed', 0, 1)",
            )
        )
    )
    streaks = (
        with_preceding_sum(
            run_stats, _JOB_KEY_COLUMNS, _RUN_ORDER, "ends_streak", "streak"
        )
        .groupBy(*_JOB_KEY_COLUMNS, "streak")
        .agg(
            *aliased_exprs(
                runs="sum(runs)",
                failures="sum(IF(status = 'failed', runs, 0))",
                processed="sum(processed) FILTER (WHERE status = 'success')",
                last_success="max(run_timestamp) FILTER (WHERE status = 'success')",
            )
        )
    )
    return streaks.groupBy(*_JOB_KEY_COLUMNS).agg(
        *aliased_exprs(
            runs="sum(runs)",
            failed_runs="sum(failures)",
            rows_processed="coalesce(sum(processed), 0)",
            last_success="max(last_success)",
            longest_failure_streak="max(failures)",
        )
    )
