"""Drug utilization metrics: generic dispensing rates, patient reach and co-dispensed classes."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from claimsflow.functions.dates import utc_month
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_dated_fills, filter_dispensed_fills
from claimsflow.session import checkpoint_with_metrics, create_small_df

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14


def generic_rate_trend(fact: DataFrame) -> DataFrame:
    """Compute the monthly and overall generic dispensing rate for each drug class."""
    monthly_counts = fact.groupBy(
        "drug_class", utc_month("fill_date_parsed").alias("fill_month")
    ).agg(*aliased_exprs(total_fills="count(*)", generic_fills="count_if(is_generic)"))
    window = "OVER (PARTITION BY drug_class)"
    return monthly_counts.selectExpr(
        "*",
        "generic_fills / total_fills AS generic_rate",
        f"sum(generic_fills) {window} / sum(total_fills) {window} AS class_rate",
    )


def patient_sketches(fact: DataFrame) -> DataFrame:
    """Compute the fill count and a HyperLogLog sketch of patients per drug class and month."""
    return (
        filter_dated_fills(fact)
        .where("patient_id IS NOT NULL AND drug_class IS NOT NULL")
        .groupBy(
            "drug_class", *aliased_exprs(year="year(fill_day)", month="month(fill_day)")
        )
        .agg(
            *aliased_exprs(
                fills="count(*)",
                patients=f"hll_sketch_agg(patient_id, {SKETCH_PRECISION})",
            )
        )
    )


def estimate_patient_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per drug class by month, by year and overall (``all``).

    Reads only the ``patient_sketches`` output, since sketches merge without double counting.
    """
    periods_expr = (
        "array(printf('%04d-%02d', year, month), printf('%04d', year), 'all')"
    )
    return (
        sketches.withColumn("period", expr(f"explode({periods_expr})"))
        .groupBy("drug_class", "period")
        .agg(
            *aliased_exprs(
                total_fills="sum(fills)",
                approx_patients="hll_sketch_estimate(hll_union_agg(patients))",
            )
        )
    )


def co_dispensed_classes(
    fact: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more drug classes with FP-Growth.

    A basket holds the distinct classes dispensed to one patient in one calendar month, so its size
    is bounded by the number of classes.
    """
    baskets, metrics = checkpoint_with_metrics(
        filter_dispensed_fills(fact)
        .where("drug_class IS NOT NULL")
        .groupBy("patient_id", trunc("fill_day", "month"))
        .agg(*aliased_exprs(items="collect_set(drug_class)"))
        .select("items"),
        total="count(*)",
        mixed="count_if(size(items) > 1)",
    )
    min_count = max(min_baskets, ceil(min_support * metrics["total"]), 1)
    if min_count <= metrics["mixed"]:
        # Subtract 0.5 so that floating-point error can't shift the count threshold.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / metrics["mixed"])
        itemsets = fp_growth.fit(baskets.where("size(items) > 1")).freqItemsets
    else:
        itemsets = create_small_df(
            fact.sparkSession, [], "items array<string>, freq bigint"
        )
    return itemsets.where("size(items) > 1").selectExpr(
        "array_join(array_sort(items), ' + ') AS classes",
        "size(items) AS class_count",
        "freq AS baskets",
        f"freq / {metrics['total']} AS support",
    )
