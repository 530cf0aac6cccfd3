"""Fill filters and lookups shared across the marts."""

from pyspark.sql import DataFrame

from claimsflow.functions.dates import utc_day
from claimsflow.operators.joins import lookup


def paid(fills: DataFrame) -> DataFrame:
    """Return fills that weren't rejected."""
    return fills.where("reject_code IS NULL")


def filter_dated_fills(fills: DataFrame) -> DataFrame:
    """Return fills with a non-null date, adding it as ``fill_day`` (UTC)."""
    dated_fills = fills.where("fill_date_parsed IS NOT NULL")
    return dated_fills.withColumn("fill_day", utc_day("fill_date_parsed"))


def filter_dispensed_fills(fills: DataFrame) -> DataFrame:
    """Return paid fills with a non-null ``patient_id`` and ``fill_day``."""
    return filter_dated_fills(paid(fills)).where("patient_id IS NOT NULL")


def filter_supplied_fills(fills: DataFrame) -> DataFrame:
    """Return dispensed fills with a positive ``days_supply``."""
    return filter_dispensed_fills(fills).where("days_supply > 0")


def filter_opioid_fills(fact: DataFrame) -> DataFrame:
    """Return opioid claims with a non-null ``patient_id``, including rejected claims."""
    return fact.where("is_opioid AND patient_id IS NOT NULL")


def with_payer(fills: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the billed plan's ``payer``, or null for an unknown plan."""
    return lookup(fills, plans.select("plan_id", "payer"), "plan_id")
