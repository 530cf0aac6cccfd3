"""Plan spend metrics: trends, cost drivers and potential savings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, expr, lower, trim

from claimsflow.functions.dates import utc_month
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.marts.selections import filter_dated_fills, paid, with_payer
from claimsflow.operators.dedupe import first_per_key, top_per_key
from claimsflow.operators.history import END_COLUMN, START_COLUMN
from claimsflow.operators.joins import lookup

_PAID_TOTALS = {"paid_fills": "count(*)", "plan_paid": "sum(plan_paid_amount)"}


def plan_cost_trend(fills: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute monthly spend per payer and the change from the previous calendar month."""
    monthly_spend = (
        with_payer(filter_dated_fills(paid(fills)), plans)
        .groupBy("payer", *aliased_exprs(fill_month="trunc(fill_day, 'month')"))
        .agg(*aliased_exprs(**_PAID_TOTALS))
    )
    window = "OVER (PARTITION BY payer ORDER BY fill_month)"
    is_consecutive = f"lag(fill_month) {window} = add_months(fill_month, -1)"
    change = expr(f"IF({is_consecutive}, plan_paid - lag(plan_paid) {window}, NULL)")
    return monthly_spend.withColumn("monthly_change", change.cast("decimal(20, 2)"))


def top_drugs_by_payer(
    fills: DataFrame, plans: DataFrame, drugs: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` NDCs by spend for each payer and year."""
    priced = filter_dated_fills(paid(fills)).where(
        "ndc IS NOT NULL AND plan_paid_amount IS NOT NULL"
    )
    spend = (
        with_payer(priced, plans)
        .groupBy("payer", "ndc", *aliased_exprs(year="year(fill_day)"))
        .agg(*aliased_exprs(**_PAID_TOTALS))
    )
    top_drugs = top_per_key(
        spend, ["payer", "year"], ["plan_paid DESC", "ndc"], top, "spend_rank"
    )
    return lookup(top_drugs, drugs.select("ndc", "drug_name"), "ndc").select(
        "payer", "year", "spend_rank", "ndc", "drug_name", *_PAID_TOTALS
    )


def spend_change_causes(fact: DataFrame) -> DataFrame:
    """Decompose each drug class's year-over-year spend change into volume, price and mix.

    ``volume_effect`` is the change in fill count at the prior year's average cost. ``price_effect``
    comes from changes in cost per fill for the same drugs. ``mix_effect`` is the residual, from
    shifts between drugs. The effects are whole cents and sum exactly to the total change. Classes
    without paid fills in both years are excluded.
    """
    yearly_drug_spend = (
        filter_dated_fills(paid(fact))
        .where("plan_paid_amount IS NOT NULL")
        .groupBy("drug_class", "ndc", *aliased_exprs(year="year(fill_day)"))
        .agg(
            *aliased_exprs(
                fills="count(*)", cents="sum(bigint(plan_paid_amount * 100))"
            )
        )
    )
    yearly_class_spend = (
        _with_prior_year(yearly_drug_spend, "drug_class, ndc")
        .groupBy("drug_class", "year")
        .agg(
            *aliased_exprs(
                fills="sum(fills)",
                cents="sum(cents)",
                repriced="coalesce(sum(cents - at_old_cost), 0)",
            )
        )
    )
    cents_exprs = {
        "plan_paid": "cents",
        "spend_change": "cents - old.cents",
        "volume_effect": "at_old_cost - old.cents",
        "price_effect": "repriced",
        "mix_effect": "cents - at_old_cost - repriced",
    }
    dollar_exprs = {
        name: f"cast(({sql}) * 0.01 AS decimal(20, 2))"
        for name, sql in cents_exprs.items()
    }
    yoy_spend = _with_prior_year(yearly_class_spend, "drug_class").where(
        "at_old_cost IS NOT NULL"
    )
    return yoy_spend.select("drug_class", "year", *aliased_exprs(**dollar_exprs))


def _with_prior_year(df: DataFrame, keys: str) -> DataFrame:
    """Add the lagged totals (``old``) and this year's fills priced at the prior year's average."""
    lag_expr = (
        f"lag(struct(year, fills, cents)) OVER (PARTITION BY {keys} ORDER BY year)"
    )
    cost_expr = "IF(old.year = year - 1, cast(old.cents AS decimal(19)) * fills DIV old.fills, NULL)"
    return df.withColumn("old", expr(lag_expr)).withColumn(
        "at_old_cost", expr(cost_expr)
    )


def find_cheaper_generics(drugs: DataFrame) -> DataFrame:
    """Match brand drugs to their cheapest lower-priced generic equivalent, with both prices."""
    join_keys = ["substance", "strength", "form"]
    priced = drugs.where("awp_unit_price > 0")
    priced = priced.withColumn("substance", lower(trim("generic_name")))
    cheapest = first_per_key(
        priced.where("is_generic"), join_keys, ["awp_unit_price", "ndc"]
    )
    return lookup(
        priced.where("NOT is_generic").selectExpr(
            *join_keys, "ndc AS brand_ndc", "awp_unit_price AS brand_price"
        ),
        cheapest.selectExpr(
            *join_keys, "ndc AS generic_ndc", "awp_unit_price AS generic_price"
        ),
        *join_keys,
        must_match=True,
        where="generic_price < brand_price",
    ).drop(*join_keys)


def generic_savings(fills: DataFrame, drugs: DataFrame) -> DataFrame:
    """Estimate savings per plan and brand drug had paid fills used the cheapest generic."""
    paid_fills = (
        paid(fills)
        .where("ingredient_cost IS NOT NULL")
        .withColumnRenamed("ndc", "brand_ndc")
    )
    savings_expr = "double(sum(ingredient_cost) * (brand_price - generic_price)) / double(brand_price)"
    return (
        lookup(paid_fills, find_cheaper_generics(drugs), "brand_ndc", must_match=True)
        .groupBy("plan_id", "brand_ndc", "generic_ndc", "brand_price", "generic_price")
        .agg(
            *aliased_exprs(
                brand_fills="count(*)",
                brand_cost="sum(ingredient_cost)",
                estimated_savings=savings_expr,
            )
        )
        .drop("brand_price", "generic_price")
    )


def member_month_cost(fills: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each plan's per member per month (PMPM) cost, counting members at month start.

    Each history version emits +1 at the first month boundary on or after its start, and -1 at the
    first on or after its end. Membership is the running total of these deltas, which avoids
    exploding patients into one row per month.
    """
    monthly_spend = (
        filter_dated_fills(paid(fills))
        .groupBy("plan_id", *aliased_exprs(fill_month="trunc(fill_day, 'month')"))
        .agg(*aliased_exprs(plan_paid="sum(plan_paid_amount)"))
    )
    member_deltas = (
        history.selectExpr(
            "plan_id",
            f"stack(2, {START_COLUMN}, 1, {END_COLUMN}, -1) AS (moment, change)",
        )
        .where("moment IS NOT NULL")
        .withColumn("just_before", expr("timestamp_micros(unix_micros(moment) - 1)"))
        .groupBy("plan_id", add_months(utc_month("just_before"), 1).alias("fill_month"))
        .agg(*aliased_exprs(change="sum(change)"))
    )
    members_expr = (
        "coalesce(sum(change) OVER (PARTITION BY plan_id ORDER BY fill_month), 0)"
    )
    return (
        monthly_spend.unionByName(member_deltas, allowMissingColumns=True)
        .where("plan_id IS NOT NULL")
        .withColumn("members", expr(members_expr))
        .where("change IS NULL")
        .withColumn("cost_per_member", expr("try_divide(double(plan_paid), members)"))
        .drop("change")
    )


def approx_cost_quantiles(fact: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of plan payments, with relative rank error of 1/``accuracy``."""
    quantiles_expr = (
        f"approx_percentile(plan_paid_amount, array(0.5, 0.9, 0.99), {accuracy})"
    )
    return (
        paid(fact)
        .where("plan_paid_amount IS NOT NULL")
        .groupBy("drug_class", "channel")
        .agg(*aliased_exprs(paid_fills="count(*)", amounts=quantiles_expr))
        .selectExpr("*", "amounts[0] AS p50", "amounts[1] AS p90", "amounts[2] AS p99")
        .drop("amounts")
    )
