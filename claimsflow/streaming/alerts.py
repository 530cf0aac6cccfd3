"""Opioid alerts, raised as soon as incoming claims show a patient using multiple providers.

The pipeline has two streaming queries. The first joins each micro-batch of claims to the current
reference tables, which a stateful query can't do. The second keeps each patient's providers in
Spark's state store, so each micro-batch looks up only its own patients.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.lakehouse import Lakehouse
from claimsflow.marts.opioids import ProviderThresholds
from claimsflow.operators.dedupe import dedupe_dimension, first_per_key
from claimsflow.operators.joins import lookup, semi_join
from claimsflow.plans.fills import blank_to_null
from claimsflow.schemas import LONG, TEXT, TIMESTAMP, text_schema, schema
from claimsflow.sources.table import Table
from claimsflow.streaming.runner import for_each_batch
from claimsflow.streaming.sinks import AppendSink, UpsertSink

PROVIDER_OBSERVATIONS = AppendSink(
    "silver",
    "opioid_providers",
    schema(text_schema("patient_id", "kind", "provider"), seen_at=TIMESTAMP),
)

OPIOID_ALERTS = UpsertSink(
    "gold",
    "opioid_alerts",
    schema(
        patient_id=TEXT,
        alerted_at=TIMESTAMP,
        prescriber_count=LONG,
        pharmacy_count=LONG,
    ),
    key="patient_id",
    dated_by="alerted_at",
)


def record_provider_observations(
    lake: Lakehouse,
    claims: DataFrame,
    drops: Table,
    drugs: Table,
    prescribers: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the patient-provider pairs in each drop's opioid claims to ``PROVIDER_OBSERVATIONS``.

    ``claims`` is a stream of raw rows with their ``drop_name``, and ``drops`` provides each drop's
    arrival time. Alerts are never retracted, so every version of a claim counts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = drops.read().selectExpr("drop_name", "arrived_at AS seen_at")
        normalized_df = blank_to_null(batch_df, keep=["drop_name"])
        enriched_df = lookup(normalized_df, arrivals, "drop_name", must_match=True)
        observations = _extract_provider_observations(
            enriched_df, drugs.read(), prescribers.read()
        )
        PROVIDER_OBSERVATIONS.add(lake, observations, batch_id)

    return for_each_batch(
        claims,
        process_batch,
        lake.progress_folder(PROVIDER_OBSERVATIONS.name),
        trigger_interval,
    )


def raise_opioid_alerts(
    lake: Lakehouse,
    thresholds: ProviderThresholds = ProviderThresholds(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream ``PROVIDER_OBSERVATIONS`` and upsert one alert per patient into ``OPIOID_ALERTS``.

    An alert takes the arrival time of the drop that triggered it, regardless of processing order.
    A patient's state has one entry per provider and drop, regardless of the number of claims.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations = batch_df.selectExpr("patient_id", "inline(seen)")
        OPIOID_ALERTS.upsert(lake, _first_alerts(observations, thresholds), batch_id)

    aggregates = aliased_exprs(seen="collect_set(struct(kind, provider, seen_at))")
    patients = PROVIDER_OBSERVATIONS.stream(lake).groupBy("patient_id").agg(*aggregates)
    return for_each_batch(
        patients,
        process_batch,
        lake.progress_folder(OPIOID_ALERTS.name),
        trigger_interval,
    )


def _extract_provider_observations(
    claims: DataFrame, drugs: DataFrame, prescribers: DataFrame
) -> DataFrame:
    opioids = dedupe_dimension(drugs, "ndc").where("is_opioid").select("ndc")
    opioid_claims = semi_join(
        semi_join(claims, opioids), prescribers.select("prescriber_id").distinct()
    )
    observations = opioid_claims.selectExpr(
        "patient_id",
        "seen_at",
        "stack(2, 'prescriber', prescriber_id, 'pharmacy', pharmacy_id) AS (kind, provider)",
    )
    return _earliest_observations(
        observations.where("patient_id IS NOT NULL AND provider IS NOT NULL")
    )


def _earliest_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy("patient_id", "kind", "provider").agg(
        *aliased_exprs(seen_at="min(seen_at)")
    )


def _first_alerts(observations: DataFrame, thresholds: ProviderThresholds) -> DataFrame:
    """Return the first arrival at which each patient reaches a provider threshold.

    Counts are pre-aggregated, so each window has one row per arrival time.
    """
    new_provider_counts = (
        _earliest_observations(observations)
        .groupBy("patient_id", "seen_at")
        .agg(
            *aliased_exprs(
                prescribers="count_if(kind = 'prescriber')",
                pharmacies="count_if(kind = 'pharmacy')",
            )
        )
    )
    window_sql = "OVER (PARTITION BY patient_id ORDER BY seen_at)"
    running_totals = new_provider_counts.selectExpr(
        "patient_id",
        "seen_at AS alerted_at",
        f"sum(prescribers) {window_sql} AS prescriber_count",
        f"sum(pharmacies) {window_sql} AS pharmacy_count",
    )
    return first_per_key(
        running_totals.where(thresholds.reached()), ["patient_id"], ["alerted_at"]
    )
