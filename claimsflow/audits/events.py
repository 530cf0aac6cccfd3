"""Event stream audits for schema drift and reconciliation against the claim files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.operators.joins import lookup
from claimsflow.plans import events
from claimsflow.schemas import EVENTS
from claimsflow.session import checkpoint_with_metrics


def event_claim_reconciliation(
    messages: DataFrame, screened_fills: DataFrame
) -> DataFrame:
    """Compare each claim's latest streamed decision with its status in the claim files."""
    decisions = events.filter_decisions(
        events.keep_first_arrivals(events.parse_events(messages))
    )
    event_statuses = events.latest_decisions(decisions).selectExpr(
        "fill_id", "status AS event_status"
    )
    claim_statuses = screened_fills.selectExpr(
        "fill_id",
        "IF(reject_code IS NULL, 'APPROVED', 'REJECTED') AS claim_status",
        "quarantine_reason",
    )
    outcome = """CASE WHEN claim_status IS NULL THEN 'no_claim'
                      WHEN quarantine_reason IS NOT NULL THEN 'quarantined'
                      WHEN event_status = claim_status THEN 'match'
                      ELSE 'mismatch' END"""
    reconciled = lookup(event_statuses, claim_statuses, "fill_id").withColumn(
        "outcome", expr(outcome)
    )
    return reconciled.drop("quarantine_reason")


def event_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times of each top-level event body field."""
    bodies = events.parse_bodies(messages).where("is_event")
    schema_variants, metrics = checkpoint_with_metrics(
        bodies.groupBy(
            *aliased_exprs(fields="array_distinct(json_object_keys(body))")
        ).agg(
            *aliased_exprs(
                messages="count(*)",
                first_seen="min(enqueued_at)",
                last_seen="max(enqueued_at)",
            )
        ),
        total="coalesce(sum(messages), 0)",
    )
    return (
        schema_variants.withColumn("field_name", explode("fields"))
        .groupBy("field_name")
        .agg(
            *aliased_exprs(
                messages="sum(messages)",
                message_share=f"sum(messages) / {metrics['total']}",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
        .withColumn("declared", col("field_name").isin(EVENTS.names))
    )
