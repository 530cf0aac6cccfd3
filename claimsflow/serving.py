"""Serving layer: register lakehouse tables as SQL views and query slices of the measures."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimsflow.functions.expressions import quoted
from claimsflow.jobs.gold import STAR_TABLES, get_star_table
from claimsflow.jobs.naming import register_gold_views, register_silver_views
from claimsflow.lakehouse import Lakehouse, Namespaces
from claimsflow.plans.measures import (
    MEASURES,
    FilterSpec,
    get_required_dimensions,
    slice_measures,
)
from claimsflow.publishing import MARTS

_DIMENSION_TABLES = {
    "patient": "dim_patient_current",
    "prescriber": "dim_prescriber",
    "pharmacy": "dim_pharmacy",
    "plan": "dim_plan",
    "drug": "dim_drug",
}


@dataclass(frozen=True)
class SliceRequest:
    """A star schema query: the attributes to group by, the filters, and the measures."""

    by: Mapping[str, str] = field(default_factory=dict)
    where: Mapping[str, FilterSpec] = field(default_factory=dict)
    measures: Mapping[str, str] = field(default_factory=MEASURES.copy)


def slice_gold(
    lake: Lakehouse,
    by: Mapping[str, str],
    where: Mapping[str, FilterSpec] | None = None,
    measures: Mapping[str, str] = MEASURES,
) -> DataFrame:
    """Run ``slice_measures`` on the gold star schema. Date filters prune fact table partitions."""
    dimension_names = get_required_dimensions([*(where or {}), *by.values()])
    dimensions = {
        name: get_star_table(lake, _DIMENSION_TABLES[name]).read()
        for name in dimension_names
    }
    return slice_measures(lake.fact_fills.read(), dimensions, by, where, measures)


def run_slice_requests(
    lake: Lakehouse, requests: Mapping[str, SliceRequest]
) -> DataFrame:
    """Run named requests on the gold star schema only, returning a row per ``request`` and group.

    The grouping columns come first, then the measures. Columns that a request does not select are
    null in its rows. A request without grouping columns always returns one row.
    """
    if not requests:
        raise ValueError("There is no request to answer.")
    results = (
        slice_gold(lake, request.by, request.where, request.measures).withColumn(
            "request", lit(name)
        )
        for name, request in requests.items()
    )
    group_columns = (column for request in requests.values() for column in request.by)
    measure_columns = (
        column for request in requests.values() for column in request.measures
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return combined.select(
        "request", *map(quoted, dict.fromkeys([*group_columns, *measure_columns]))
    )


def register_tables(
    lake: Lakehouse, namespaces: Namespaces = Namespaces()
) -> list[str]:
    """Register views for existing silver, star schema and mart tables, and return their names."""
    lake = replace(lake, namespaces=namespaces)
    gold_tables = {name: get_star_table(lake, name) for name in STAR_TABLES}
    gold_tables |= {name: lake.table("gold", name) for name in MARTS}
    return register_silver_views(lake) + register_gold_views(lake, gold_tables)
