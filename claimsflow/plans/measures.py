"""The four claims measures, grouped by any star schema attributes. Rejected claims are included."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.plans.star import DIMENSION_JOIN_KEYS, date_attributes_sql, star_join

MEASURES = {
    "total_fills": "count(*)",
    "total_plan_paid": "sum(plan_paid_amount)",
    "opioid_fills": "count_if(is_opioid)",
    "generic_dispensing_rate": "try_divide(count_if(is_generic), count(*))",
}

# A value that an attribute must equal, a list of allowed values, or a predicate on its column.
FilterSpec = str | int | bool | list | Callable[[Column], Column]


def aggregate_measures(
    fact: DataFrame,
    by: Sequence[str | Column] = (),
    measures: Mapping[str, str] = MEASURES,
) -> DataFrame:
    """Compute ``measures`` (name to SQL aggregate) grouped by fact columns, or over all fills."""
    return fact.groupBy(*by).agg(*aliased_exprs(**measures))


def slice_measures(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Mapping[str, str],
    where: Mapping[str, FilterSpec] | None = None,
    measures: Mapping[str, str] = MEASURES,
) -> DataFrame:
    """Aggregate the measures by any attributes, propagating dimension filters to the fact table.

    ``by`` maps output names to attributes, such as ``{"home": "patient.state"}``. An unqualified
    attribute is a fact column. Only referenced dimensions are joined, filtered ones first, so that
    later joins process fewer rows. If the fact table is partitioned by ``month_key``, filters on
    ``date`` also prune partitions.
    """
    where = where or {}
    attributes = [*where, *by.values()]
    required_dimensions = {
        name: dimensions[name] for name in get_required_dimensions(attributes)
    }
    fills = star_join(
        _prune_month_partitions(fact, where),
        required_dimensions,
        [*attributes, *measures.values()],
    )
    for attribute, spec in where.items():
        fills = fills.where(_build_filter_condition(col(attribute), spec))
    return aggregate_measures(fills, aliased_exprs(**by), measures)


def get_required_dimensions(attributes: Iterable[str]) -> list[str]:
    """Return the dimensions that must be joined for ``attributes``, in order of first reference."""
    prefixes = dict.fromkeys(attribute.partition(".")[0] for attribute in attributes)
    return [prefix for prefix in prefixes if prefix in DIMENSION_JOIN_KEYS]


def measure_subtotals(fills: DataFrame, by: Mapping[str, str]) -> DataFrame:
    """Compute the four measures over ``star_join`` rows for every subset of the ``by`` attributes.

    ``rolled_up`` is the grouping ID: a bit is set for each rolled-up attribute, with the first
    attribute as the most significant bit. It distinguishes a subtotal from a group whose attribute
    is actually null. Fills are pre-aggregated before the cube to avoid replicating each fill once
    per grouping set.
    """
    pre_aggregated = fills.groupBy(*aliased_exprs(**by)).agg(
        *aliased_exprs(
            fills="count(*)",
            paid="sum(plan_paid_amount)",
            opioids="count_if(is_opioid)",
            generics="count_if(is_generic)",
        )
    )
    totals = pre_aggregated.cube(*by).agg(
        *aliased_exprs(
            rolled_up="int(grouping_id())",
            total_fills="sum(fills)",
            total_plan_paid="cast(sum(paid) AS decimal(20, 2))",
            opioid_fills="sum(opioids)",
            generic_dispensing_rate="sum(generics) / sum(fills)",
        )
    )
    return totals.select("rolled_up", *by, *MEASURES)


def _prune_month_partitions(
    fact: DataFrame, where: Mapping[str, FilterSpec]
) -> DataFrame:
    """Keep months in which at least one day matches all date filters. Month 0 holds null dates."""
    date_filters = {
        key.removeprefix("date."): where[key]
        for key in where
        if key.startswith("date.")
    }
    if not date_filters or "month_key" not in fact.columns:
        return fact

    def matches_filters(day: Column) -> Column:
        return reduce(
            and_,
            (
                _build_filter_condition(day[name], spec)
                for name, spec in date_filters.items()
            ),
        )

    month_start_sql = "make_date(int(month_key DIV 100), nullif(month_key % 100, 0), 1)"
    days_sql = f"transform(sequence(0, 30), n -> least(date_add({month_start_sql}, n), last_day({month_start_sql})))"
    return fact.where(
        exists(
            expr(f"transform({days_sql}, one -> {date_attributes_sql('one')})"),
            matches_filters,
        )
    )


def _build_filter_condition(attribute: Column, spec: FilterSpec) -> Column:
    return spec(attribute) if callable(spec) else attribute.isin(spec)
