"""The silver and gold tables as lazy views over a folder of source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimsflow.operators.dedupe import dedupe_dimension, drop_copies
from claimsflow.operators.history import build_history, current_rows
from claimsflow.plans.fills import dedupe_fills, cast_fills, with_quarantine_reason
from claimsflow.plans.labels import flatten_labels, evaluate_pulls, latest_labels
from claimsflow.plans.patients import PATIENT_SCD_CONFIG
from claimsflow.plans.star import build_fact
from claimsflow.schemas import DRUG_ATTRIBUTES, FACT_FILLS
from claimsflow.sources.folder import SourceFolder


class Layers:
    """On-demand views of the tables that the jobs materialize, for ad hoc queries on raw data.

    Deduplicating claims compares all raw fields, so every query on fills incurs a full shuffle.
    For repeated queries, build the lakehouse and query the materialized star schema.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.source = SourceFolder(spark, data_dir)

    @cached_property
    def screened_fills(self) -> DataFrame:
        """Deduplicated, typed claims with ``quarantine_reason`` and without ``drug_name``."""
        deduped = dedupe_fills(self.source.read("fills_raw")).drop("drug_name")
        return cast_fills(
            with_quarantine_reason(deduped, self.source.read("prescribers"))
        )

    @cached_property
    def fills(self) -> DataFrame:
        """Clean fills, omitting ``drug_name`` to avoid a join to the drug dimension."""
        return self.screened_fills.where("quarantine_reason IS NULL").drop(
            "quarantine_reason"
        )

    @cached_property
    def fact(self) -> DataFrame:
        """Clean fills enriched with the drug name, drug attributes and date key."""
        drugs = self.source.read("drugs")
        drug_columns = ("drug_name", *DRUG_ATTRIBUTES.names)
        return build_fact(self.fills, drugs, drug_columns).selectExpr(*FACT_FILLS.names)

    @cached_property
    def history(self) -> DataFrame:
        """SCD Type 2 patient history. Assumes a patient's rows within a snapshot are identical."""
        return build_history(
            self.source.read("patient_snapshots"), PATIENT_SCD_CONFIG, drop_copies
        )

    @cached_property
    def prescribers(self) -> DataFrame:
        """One row per prescriber."""
        return drop_copies(self.source.read("prescribers"), "prescriber_id")

    @cached_property
    def pharmacies(self) -> DataFrame:
        """One row per pharmacy."""
        return drop_copies(self.source.read("pharmacies"), "pharmacy_id")

    @cached_property
    def plans(self) -> DataFrame:
        """One row per health plan."""
        return drop_copies(self.source.read("health_plans"), "plan_id")

    @cached_property
    def drugs(self) -> DataFrame:
        """One row per NDC."""
        return dedupe_dimension(self.source.read("drugs"), "ndc")

    @cached_property
    def labels(self) -> DataFrame:
        """The latest label per NDC."""
        pages = self.source.read("label_pages")
        return latest_labels(flatten_labels(pages, evaluate_pulls(pages)))

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        """Dimension tables, keyed by the names that ``star_join`` expects."""
        return {
            "patient": current_rows(self.history),
            "prescriber": self.prescribers,
            "pharmacy": self.pharmacies,
            "plan": self.plans,
            "drug": self.drugs,
        }
