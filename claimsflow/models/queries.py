"""Entry points that train and apply each model on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimsflow.models import anomalies, lapses, rejections, spend
from claimsflow.plans.layers import Layers


def reject_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rejection probability for claims from 2025 onward, training on earlier claims."""
    return rejections.reject_risk(
        Layers(spark, data_dir).fact, learn_before=date(2025, 1, 1)
    )


def refill_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict refill lapse probability for 2025 fills, training on earlier fills."""
    return lapses.refill_lapse_risk(Layers(spark, data_dir).fact, year=2025)


def patient_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's forecast and actual plan spend for the second half of 2025."""
    return spend.forecast_spend(Layers(spark, data_dir).fact, start=date(2025, 7, 1))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by anomaly score across price, quantity, supply and providers."""
    layers = Layers(spark, data_dir)
    return anomalies.claim_anomaly_scores(
        layers.fact, layers.drugs, layers.prescribers, layers.pharmacies
    )
