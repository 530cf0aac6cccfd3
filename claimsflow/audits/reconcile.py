"""Reconciliation of claim counts, paid amounts and data types across the stored layers."""

import logging
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from claimsflow.lakehouse import Lakehouse
from claimsflow.plans.fills import with_quarantine_reason
from claimsflow.schemas import BOOLEAN, MONEY_COLUMNS, MONEY_TOTAL, TEXT, schema
from claimsflow.session import run_concurrently, create_small_df
from claimsflow.sources.table import Table

log = logging.getLogger(__name__)

CHECK_REPORT_SCHEMA = schema(
    check_name=TEXT, expected=MONEY_TOTAL, actual=MONEY_TOTAL, passed=BOOLEAN
)

_ROW_COUNT_EXPR = "count(*) AS fills"
_PAID_TOTAL_EXPR = (
    "coalesce(sum(try_cast(plan_paid_amount AS decimal(10, 2))), 0) AS paid"
)


@dataclass(frozen=True)
class CheckResult:
    """The result of a reconciliation check. ``passed`` is None if no threshold is set."""

    check_name: str
    expected: int | Decimal
    actual: int | Decimal
    passed: bool | None


def reconcile_layers(
    lake: Lakehouse, prescribers: DataFrame, max_undated: int | None = None
) -> DataFrame:
    """Run six reconciliation checks on the bronze, clean, quarantine and gold tables.

    Metrics are computed separately for each table, using the types stored in its files, so a
    corrupt layer fails its check instead of aborting the run.
    """
    fact_fills = _read_with_file_schema(lake.fact_fills)
    revalidated = with_quarantine_reason(
        lake.quarantined_fills.read_or_empty(), prescribers
    )
    metric_dfs = [
        lake.bronze_fills.read_or_empty().selectExpr(_ROW_COUNT_EXPR),
        _read_with_file_schema(lake.clean_fills).selectExpr(
            _ROW_COUNT_EXPR, _PAID_TOTAL_EXPR
        ),
        revalidated.selectExpr(
            _ROW_COUNT_EXPR, "count_if(quarantine_reason IS NULL) AS known"
        ),
        fact_fills.selectExpr(
            _ROW_COUNT_EXPR, _PAID_TOTAL_EXPR, "count_if(date_key IS NULL) AS undated"
        ),
    ]
    bronze, clean, quarantine, gold = run_concurrently(
        lake.spark, [df.first for df in metric_dfs]
    )
    silver_count = clean.fills + quarantine.fills
    decimal_column_count = sum(
        isinstance(fact_fills.schema[c].dataType, DecimalType) for c in MONEY_COLUMNS
    )
    undated_within_limit = None if max_undated is None else gold.undated <= max_undated
    checks = [
        CheckResult(
            "layer_counts", bronze.fills, silver_count, silver_count <= bronze.fills
        ),
        CheckResult("null_date_keys", 0, gold.undated, undated_within_limit),
        _check_equal("gold_rows", clean.fills, gold.fills),
        _check_equal("paid_total", clean.paid, gold.paid),
        _check_equal("money_types", len(MONEY_COLUMNS), decimal_column_count),
        _check_equal("quarantine_orphans", 0, quarantine.known),
    ]
    for check in checks:
        if check.passed is False:
            log.warning("Reconciliation failed: %s", check)
    return create_small_df(lake.spark, map(asdict, checks), CHECK_REPORT_SCHEMA)


def _check_equal(
    name: str, expected: int | Decimal, actual: int | Decimal
) -> CheckResult:
    return CheckResult(name, expected, actual, expected == actual)


def _read_with_file_schema(table: Table) -> DataFrame:
    """Read a table with its file schema, adding missing declared columns as untyped nulls."""
    df = table.read_as_stored() if table.exists() else table.spark.range(0)
    missing_columns = set(table.schema.names) - set(df.columns)
    return df.selectExpr("*", *(f"NULL AS {name}" for name in missing_columns))
