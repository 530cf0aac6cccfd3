"""Raw claim cleansing: deduplicate, cast and validate fills against drugs and prescribers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from claimsflow.functions import parsing
from claimsflow.functions.expressions import quoted
from claimsflow.operators.dedupe import ascending, dedupe_dimension, latest_per_key
from claimsflow.operators.joins import (
    anti_join,
    broadcast_if_small,
    key_bytes_sql,
    lookup,
)
from claimsflow.operators.sieve import Sieve
from claimsflow.schemas import CLEAN_FILLS, MONEY_COLUMNS, QUARANTINED_FILLS, RAW_FILLS


def blank_to_null(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the claim fields with empty strings as null, as in CSV, then the ``keep`` columns."""
    field_exprs = (
        f"IF({name} = '', NULL, {name}) AS {name}" for name in RAW_FILLS.names
    )
    return raw.selectExpr(*field_exprs, *keep)


def keep_latest_fills(fills: DataFrame, last_ties: Sequence[str] = ()) -> DataFrame:
    """Keep the most recently ingested row for each claim. Extra columns pass through.

    Ties on ingestion time are broken by the raw values in ascending order, so the result does not
    depend on input order. ``last_ties`` are sort expressions that break ties among exact duplicates.
    """
    timestamped = fills.withColumn("_taken_at", parsing.parse_iso_time("_ingested_at"))
    tiebreakers = [*ascending(RAW_FILLS.names[1:]), *last_ties]
    return latest_per_key(timestamped, ["fill_id"], "_taken_at", tiebreakers).drop(
        "_taken_at"
    )


def dedupe_fills(raw: DataFrame) -> DataFrame:
    """Deduplicate raw claims to the latest row per fill, leaving the fields as strings."""
    return keep_latest_fills(blank_to_null(raw))


def dedupe_fills_selectively(raw: DataFrame) -> DataFrame:
    """Deduplicate like ``dedupe_fills``, without sorting or shuffling claims that occur only once.

    Duplicate IDs are computed eagerly in a separate pass. ``raw`` is then scanned twice more.
    """
    fills = blank_to_null(raw)
    duplicate_filter = Sieve.of_repeats(fills.select("fill_id"))
    return duplicate_filter.passed(fills).unionByName(
        dedupe_fills(duplicate_filter.caught(fills))
    )


def parse_fill_dates(
    fills: DataFrame, column: str = "fill_date", into: str = "fill_date_parsed"
) -> DataFrame:
    """Replace the date string with a timestamp, or null if it cannot be parsed."""
    return fills.withColumn(column, parsing.parse_fill_date(column)).withColumnRenamed(
        column, into
    )


def fix_days_supply(fills: DataFrame, column: str = "days_supply") -> DataFrame:
    """Parse days supply as a non-negative integer. A minus sign is treated as a data entry error."""
    return fills.withColumn(column, parsing.parse_magnitude(column))


def cast_currency_columns(
    fills: DataFrame, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Cast currency strings to decimals so that sums are exact to the cent."""
    return fills.withColumns(
        {column: parsing.parse_money(column) for column in columns}
    )


def cast_fills(fills: DataFrame) -> DataFrame:
    """Cast claim fields to their silver types. Invalid values become null; no rows are dropped."""
    return (
        fills.transform(parse_fill_dates)
        .transform(fix_days_supply)
        .transform(cast_currency_columns)
        .withColumns(
            {
                "quantity_dispensed": parsing.parse_integer("quantity_dispensed"),
                "refill_number": parsing.parse_integer("refill_number"),
                "is_refill": parsing.parse_flag("is_refill"),
                "_ingested_at": parsing.parse_iso_time("_ingested_at"),
            }
        )
    )


def standardize_drug_name(fills: DataFrame, drugs: DataFrame) -> DataFrame:
    """Replace ``drug_name`` with the name from the drug dimension, or null for an unknown NDC."""
    drug_names = dedupe_dimension(drugs, "ndc").selectExpr(
        "ndc", "drug_name AS _listed_name"
    )
    joined = lookup(fills, drug_names, "ndc")
    return joined.withColumn("drug_name", expr("_listed_name")).drop("_listed_name")


def with_quarantine_reason(
    fills: DataFrame, dimension: DataFrame, key: str = "prescriber_id"
) -> DataFrame:
    """Add ``quarantine_reason``: ``null_key``, ``orphan_key``, or null if ``dimension`` has the key."""
    known_keys = dimension.selectExpr(quoted(key), "true AS _is_known").distinct()
    reason_sql = f"""CASE WHEN {quoted(key)} IS NULL THEN 'null_key'
                      WHEN _is_known IS NULL THEN 'orphan_key' END"""
    flagged = lookup(fills, known_keys, key).withColumn(
        "quarantine_reason", expr(reason_sql)
    )
    return flagged.drop("_is_known")


def validate_deduped_fills(
    deduped: DataFrame,
    drugs: DataFrame,
    prescribers: DataFrame,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Cast and validate claims that are already deduplicated. Extra columns pass through.

    If the original ``raw`` rows are provided, claims with known prescribers avoid the shuffle even
    when the prescriber table is too large to broadcast.
    """
    fills = standardize_drug_name(deduped, drugs)
    if raw is None:
        return cast_fills(with_quarantine_reason(fills, prescribers))
    return cast_fills(_flag_unknown_prescribers(fills, prescribers, raw))


def validate_fills(
    raw: DataFrame, drugs: DataFrame, prescribers: DataFrame
) -> DataFrame:
    """Deduplicate and cast raw claims, adding a quarantine reason to the invalid ones.

    The prescriber is validated after deduplication, so a superseded row with a valid prescriber
    does not keep a claim out of quarantine.
    """
    return validate_deduped_fills(
        dedupe_fills_selectively(raw), drugs, prescribers, raw
    )


def split_quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into clean and quarantined DataFrames. Each claim is in exactly one."""
    return (
        validated.where("quarantine_reason IS NULL").selectExpr(*CLEAN_FILLS.names),
        validated.where("quarantine_reason IS NOT NULL").selectExpr(
            *QUARANTINED_FILLS.names
        ),
    )


def _flag_unknown_prescribers(
    fills: DataFrame, prescribers: DataFrame, raw: DataFrame
) -> DataFrame:
    """Apply ``with_quarantine_reason``, prefiltering on unknown IDs if a broadcast is too large."""
    known_ids = prescribers.select("prescriber_id")
    hinted_ids = broadcast_if_small(
        known_ids, known_ids.selectExpr(key_bytes_sql("prescriber_id")).first()[0]
    )
    if hinted_ids is not known_ids:
        return with_quarantine_reason(fills, hinted_ids)
    referenced_ids = blank_to_null(raw).select("prescriber_id").distinct()
    orphan_filter = Sieve.of(anti_join(referenced_ids, known_ids.distinct()))
    flagged = with_quarantine_reason(orphan_filter.caught(fills), known_ids)
    valid = orphan_filter.passed(fills).withColumn(
        "quarantine_reason", lit(None).cast("string")
    )
    return valid.unionByName(flagged)
