"""Data quality audits of the raw claims before cleansing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsflow.functions import parsing
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.operators.dedupe import ascending, first_per_key
from claimsflow.operators.joins import lookup, semi_join
from claimsflow.operators.sequence import with_previous
from claimsflow.operators.sieve import Sieve
from claimsflow.plans.fills import (
    blank_to_null,
    keep_latest_fills,
    with_quarantine_reason,
)
from claimsflow.schemas import MONEY_COLUMNS, RAW_FILLS
from claimsflow.session import checkpoint, create_small_df


def raw_fault_profile(raw_fills: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Count the rows with each known fault, per drop and feed. A row can have several faults."""
    parsed = with_quarantine_reason(
        blank_to_null(raw_fills, keep=["drop_name"]), prescribers
    ).withColumns(
        {
            "day": parsing.parse_fill_date("fill_date"),
            "supply": parsing.parse_integer("days_supply"),
            **{
                f"read_{column}": parsing.parse_money(column)
                for column in MONEY_COLUMNS
            },
        }
    )
    fault_conditions = {
        "bad_dates": "day IS NULL",
        "negative_supply": "supply < 0",
        "null_prescriber": "quarantine_reason = 'null_key'",
        "orphan_prescriber": "quarantine_reason = 'orphan_key'",
        "bad_money": " OR ".join(
            f"{c} IS NOT NULL AND read_{c} IS NULL" for c in MONEY_COLUMNS
        ),
        "unbalanced": "read_copay_amount + read_plan_paid_amount != read_total_paid_amount",
    }
    return parsed.groupBy(
        "drop_name", *aliased_exprs(source_system="_source_system")
    ).agg(
        *aliased_exprs(raw_rows="count(*)", distinct_fills="count(DISTINCT fill_id)"),
        *aliased_exprs(
            **{
                fault: f"count_if({condition})"
                for fault, condition in fault_conditions.items()
            }
        ),
    )


def fill_date_spellings(raw_fills: DataFrame) -> DataFrame:
    """Count total and unparseable fill dates per feed and format pattern.

    A pattern has ``9`` for each digit and ``a`` for each letter. A frequent pattern that never
    parses indicates a new format to add to ``FILL_DATE_FORMATS``.
    """
    pattern_sql = (
        "regexp_replace(regexp_replace(fill_date, '[0-9]', '9'), '[A-Za-z]', 'a')"
    )
    return (
        blank_to_null(raw_fills)
        .withColumn("parsed", parsing.parse_fill_date("fill_date"))
        .groupBy(*aliased_exprs(source_system="_source_system", shape=pattern_sql))
        .agg(
            *aliased_exprs(
                raw_rows="count(*)",
                unreadable="count_if(parsed IS NULL)",
                unreadable_example="min(fill_date) FILTER (WHERE parsed IS NULL)",
            )
        )
    )


def claim_corrections(raw_fills: DataFrame) -> DataFrame:
    """Return each resubmission that changed a claim, with the changed fields and paid delta.

    Versions are ordered by ingestion time, with ties deduplicated as in cleansing. A claim's deltas
    therefore sum to the difference between its first version and the one that cleansing retains.
    """
    fields = [
        name for name in RAW_FILLS.names if name not in ("fill_id", "_ingested_at")
    ]
    duplicates = _get_duplicate_claims(raw_fills).withColumn(
        "corrected_at", parsing.parse_iso_time("_ingested_at")
    )
    versions = first_per_key(duplicates, ["fill_id", "corrected_at"], ascending(fields))
    changed_fields_sql = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')" for name in fields
    )
    return (
        with_previous(versions, ["fill_id"], ["corrected_at"], [*fields, "paid"])
        .where("previous IS NOT NULL")
        .selectExpr(
            "fill_id",
            "corrected_at",
            "previous.corrected_at AS previous_at",
            f"concat_ws(', ', {changed_fields_sql}) AS changed_fields",
            "cast(coalesce(paid, 0) - coalesce(previous.paid, 0) AS decimal(20, 2)) AS paid_change",
        )
        .where("changed_fields != ''")
    )


def resubmitted_claims(raw_fills: DataFrame) -> DataFrame:
    """Return duplicated claims with version counts and the paid amount deduplication removes."""
    duplicates = _get_duplicate_claims(raw_fills)
    totals = duplicates.groupBy("fill_id").agg(
        *aliased_exprs(
            raw_rows="count(*)",
            versions=f"count(DISTINCT struct({', '.join(RAW_FILLS.names)}))",
            drops="count(DISTINCT drop_name)",
            all_paid="coalesce(sum(paid), 0)",
        )
    )
    latest = keep_latest_fills(duplicates).selectExpr(
        "fill_id", "paid AS kept_plan_paid"
    )
    removed_amount = expr(
        "cast(all_paid - coalesce(kept_plan_paid, 0) AS decimal(20, 2))"
    )
    claims = lookup(totals, latest, "fill_id", match_nulls=True)
    return claims.withColumn("removed_plan_paid", removed_amount).drop("all_paid")


def star_key_audit(fills: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Check the referential integrity of each foreign key in the fills against its raw dimension.

    ``fanout_rows`` is the number of extra rows a join would produce without deduplicating the
    dimension. Both sides are pre-aggregated by key to avoid running that row-level join.
    """
    fills_by_key = fills.unpivot([], list(dimensions), "key_column", "key").groupBy(
        "key_column", "key"
    )
    dimension_keys = reduce(
        DataFrame.unionByName,
        (
            table.selectExpr(f"'{c}' AS key_column", f"{c} AS key")
            for c, table in dimensions.items()
        ),
    )
    key_counts = lookup(
        fills_by_key.agg(*aliased_exprs(fills="count(*)")),
        dimension_keys.groupBy("key_column", "key").agg(
            *aliased_exprs(matches="count(*)")
        ),
        "key_column",
        "key",
    )
    # Ensure every key column has an output row even when there are no fills.
    placeholder_rows = create_small_df(
        fills.sparkSession,
        [{"key_column": column, "fills": 0} for column in dimensions],
        "key_column string, fills bigint",
    )
    is_orphan = "key IS NOT NULL AND matches IS NULL"
    return (
        key_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            *aliased_exprs(
                null_fills="sum(IF(key IS NULL, fills, 0))",
                orphan_fills=f"sum(IF({is_orphan}, fills, 0))",
                orphan_keys=f"count_if({is_orphan})",
                matched_fills="sum(IF(matches > 0, fills, 0))",
                fanout_rows="sum(IF(matches > 0, fills * (matches - 1), 0))",
            )
        )
    )


def _get_duplicate_claims(raw_fills: DataFrame) -> DataFrame:
    """Return all rows of duplicated claims, with the parsed plan payment as ``paid``.

    Duplicates are rare, so detecting them by ID alone avoids shuffling full rows of unique claims.
    """
    normalized = blank_to_null(raw_fills, keep=["drop_name"])
    candidates = Sieve.of_repeats(normalized.select("fill_id")).caught(normalized)
    duplicate_ids = (
        candidates.groupBy("fill_id").count().where("count > 1").select("fill_id")
    )
    duplicates = semi_join(candidates, duplicate_ids, match_nulls=True)
    return checkpoint(
        duplicates.withColumn("paid", parsing.parse_money("plan_paid_amount"))
    )
