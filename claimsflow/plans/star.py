"""The star schema: the fact table, the date dimension and the fact-to-dimension joins."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions.dates import date_key, utc_day
from claimsflow.operators.dedupe import dedupe_dimension
from claimsflow.operators.joins import lookup
from claimsflow.schemas import DRUG_ATTRIBUTES

# The fact table's foreign key for each dimension.
DIMENSION_JOIN_KEYS = {
    "patient": "patient_id",
    "prescriber": "prescriber_id",
    "pharmacy": "pharmacy_id",
    "plan": "plan_id",
    "drug": "ndc",
}


def build_fact(
    fills: DataFrame,
    drugs: DataFrame,
    drug_columns: Sequence[str] = tuple(DRUG_ATTRIBUTES.names),
) -> DataFrame:
    """Build the fact table, denormalizing drug attributes so the measures need no join."""
    attributes = dedupe_dimension(drugs, "ndc").selectExpr("ndc", *drug_columns)
    return lookup(fills, attributes, "ndc").withColumn(
        "date_key", date_key("fill_date_parsed")
    )


def build_dim_date(fills: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per UTC day that has a fill."""
    days = fills.select(utc_day("fill_date_parsed").alias("date")).distinct()
    return (
        days.where("date IS NOT NULL")
        .selectExpr(f"{date_attributes_sql('date')} AS day")
        .select("day.*")
    )


def star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], used_in: Iterable[str] = ()
) -> DataFrame:
    """Left join each dimension to the fact table as a struct column, and add a ``date`` struct.

    Attributes can then be referenced as ``patient.state`` or ``date.year``. Dimensions must have
    one row per key; a fill with a null or unmatched key is kept, with a null struct. Date
    attributes are derived from the fill date and need no join.

    Spark reads a whole struct once two of its fields are used. To avoid that, pass the downstream
    SQL expressions as ``used_in``: each dimension they mention is pruned to the referenced columns.
    """
    downstream_sql = " ".join(used_in)
    for name, dimension in dimensions.items():
        join_key = DIMENSION_JOIN_KEYS[name]
        fields = (
            ", ".join(dict.fromkeys(re.findall(rf"\b{name}\.(\w+)", downstream_sql)))
            or "*"
        )
        fact = lookup(
            fact,
            dimension.selectExpr(join_key, f"struct({fields}) AS {name}"),
            join_key,
        )
    fact_with_date = fact.withColumn("date", utc_day("fill_date_parsed"))
    return fact_with_date.withColumn("date", expr(date_attributes_sql("date")))


def date_attributes_sql(date_sql: str) -> str:
    """Return SQL for a struct of the date dimension attributes of ``date_sql``."""
    return f"""struct(
        {date_sql} AS date,
        year({date_sql}) * 10000 + month({date_sql}) * 100 + day({date_sql}) AS date_key,
        year({date_sql}) AS year,
        month({date_sql}) AS month,
        dayofweek({date_sql}) AS day_of_week
    )"""
