"""One-off schema migrations for stored tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsflow.functions.expressions import quoted
from claimsflow.plans.fills import cast_currency_columns
from claimsflow.schemas import LONG, MONEY_COLUMNS, MONEY_TOTAL, text_schema, schema
from claimsflow.session import create_small_df
from claimsflow.sources.table import Table

log = logging.getLogger(__name__)

RETYPE_REPORT_SCHEMA = schema(
    text_schema("column_name", "type_before", "type_after"),
    values_kept=LONG,
    values_lost=LONG,
    total=MONEY_TOTAL,
)


def migrate_money_to_decimal(
    table: Table, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Migrate a table's currency columns from string to decimal and report values lost in the cast.

    The report has one row per column, computed from the stored table before and after the rewrite.
    """
    count_exprs = [f"count({quoted(column)})" for column in columns]
    sum_exprs = [f"sum({quoted(column)})" for column in columns]

    before_df = table.read_as_stored()
    counts_before = before_df.selectExpr(*count_exprs).first()
    table.overwrite(cast_currency_columns(before_df, columns), replace_schema=True)
    after_df = table.read_as_stored()
    metrics = after_df.selectExpr(*count_exprs, *sum_exprs).first()
    counts_after = metrics[: len(columns)]
    totals = metrics[len(columns) :]

    report_rows = (
        {
            "column_name": column,
            "type_before": before_df.schema[column].dataType.simpleString(),
            "type_after": after_df.schema[column].dataType.simpleString(),
            "values_kept": counts_after[index],
            "values_lost": counts_before[index] - counts_after[index],
            "total": totals[index],
        }
        for index, column in enumerate(columns)
    )
    return create_small_df(table.spark, report_rows, RETYPE_REPORT_SCHEMA)
