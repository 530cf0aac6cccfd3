"""Rebuild, merge and revalidate the clean and quarantined claims in the silver layer."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit, struct

from claimsflow.functions.dates import month_key
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.functions.parsing import parse_fill_date
from claimsflow.lakehouse import RECEIVED_TEXT, Lakehouse
from claimsflow.operators.dedupe import dedupe_dimension
from claimsflow.operators.joins import (
    anti_join,
    broadcast_if_small,
    key_bytes_sql,
    lookup,
    semi_join,
)
from claimsflow.operators.sieve import KeySet, Sieve
from claimsflow.plans.fills import (
    blank_to_null,
    keep_latest_fills,
    validate_deduped_fills,
    dedupe_fills_selectively,
    standardize_drug_name,
    with_quarantine_reason,
)
from claimsflow.schemas import CLEAN_FILLS, DRUG_ATTRIBUTES, RAW_FILLS
from claimsflow.session import checkpoint_with_metrics, checkpoint, create_small_df
from claimsflow.sources.rewrite import PartitionRewrite, upsert
from claimsflow.sources.table import Table

log = logging.getLogger(__name__)

# Select expressions that reconstruct the raw row from a mergeable silver row.
_RAW_COLUMN_EXPRS = [
    f"as_received.{c}" if c in RECEIVED_TEXT.names else c for c in RAW_FILLS.names
]


@dataclass(frozen=True)
class SilverCounts:
    """Row counts of the clean and quarantine tables after a run."""

    rows_processed: int
    rows_quarantined: int
    status: str = "success"


@dataclass(frozen=True)
class MergePlan:
    """The changes to silver for one batch of raw claims, computed but not yet written.

    Claims are counted as ``inserted`` (new), ``updated`` (a superseding version, or the same one
    affected by changed drugs or prescribers) or ``ignored`` (a duplicate or an outdated version).
    ``removed`` holds the existing rows that ``rewrite.added`` replaces. ``new_basis`` is set unless
    silver is known to be unchanged since the last merge, and that merge used the same drugs,
    prescribers and ``measured`` flag.
    """

    inserted: int
    updated: int
    ignored: int
    lake: Lakehouse = field(repr=False)
    rewrite: PartitionRewrite = field(repr=False)
    removed: DataFrame = field(repr=False)
    new_basis: Row | None = field(repr=False)

    def apply(self) -> int:
        """Apply the merge and return the number of rows written."""
        if self.new_basis:
            _clear_reference_basis(self.lake)
        rows_written = self.rewrite.apply()
        if self.new_basis:
            basis = self.lake.merge_basis
            basis.overwrite(
                create_small_df(basis.spark, [self.new_basis.asDict()], basis.schema)
            )
        log.info("Merged fills by writing %d rows: %s", rows_written, self)
        return rows_written


def rebuild_silver(
    lake: Lakehouse, raw: DataFrame, drugs: DataFrame, prescribers: DataFrame
) -> SilverCounts:
    """Overwrite the clean and quarantine tables, including their schemas, from ``raw``."""
    _clear_reference_basis(lake)
    metrics = lake.silver_fills.overwrite(
        to_silver_rows(lake, dedupe_fills_selectively(raw), drugs, prescribers, raw),
        replace_schema=True,
        tally={"clean": "status = 'clean'"},
    )
    counts = SilverCounts(metrics["clean"], metrics["rows"] - metrics["clean"])
    log.info("Rebuilt silver fills: %s", counts)
    return counts


def count_silver(lake: Lakehouse) -> SilverCounts:
    """Count the rows in the clean and quarantine tables."""
    fills = lake.silver_fills.read_or_empty()
    counts = fills.selectExpr(
        "count_if(status = 'clean')", "count_if(status = 'quarantined')"
    )
    return SilverCounts(*counts.first())


def plan_merge(
    lake: Lakehouse,
    raw: DataFrame,
    drugs: DataFrame,
    prescribers: DataFrame,
    measured: bool = False,
) -> MergePlan:
    """Plan a merge of ``raw`` into silver, using the same deduplication rules as a rebuild.

    Bronze isn't read, and most silver partitions are scanned only for ids. New claims are appended,
    and only the old and new partitions of updated claims are rewritten. If the drugs or prescribers
    have changed, the affected existing claims are revalidated along with the batch. Set
    ``measured`` if the caller keeps measures in sync with each merge.
    """
    if not lake.mergeable:
        raise ValueError(
            "Merging into silver needs a lakehouse made with mergeable=True."
        )
    silver = lake.silver_fills
    existing = lake.silver_fills.read_or_empty()
    basis = Row(lookups=_hash_reference_data(drugs, prescribers), measured=measured)
    new_basis = None if lake.merge_basis.read_or_empty().first() == basis else basis
    incoming = blank_to_null(raw).selectExpr("*", "'batch' AS origin")
    if not silver.exists():
        matched = existing
    else:
        if new_basis:
            incoming = incoming.unionByName(
                _find_stale_claims(silver, drugs, prescribers)
            )
        matched = _read_stored_claims(silver, existing, incoming)

    partition_expr = silver.partition_name()
    versions = incoming.unionByName(
        matched.selectExpr(*_RAW_COLUMN_EXPRS, "'stored' AS origin")
    )
    resolved, metrics = checkpoint_with_metrics(
        to_silver_rows(
            lake,
            _resolve_claim_versions(versions, matched, partition_expr),
            drugs,
            prescribers,
            versions,
        ),
        inserted="count_if(outcome = 'inserted')",
        updated="count_if(outcome = 'updated')",
        ignored="count_if(outcome = 'ignored')",
        entered=f"collect_set(IF(outcome = 'inserted', {partition_expr}, NULL))",
        rewritten=f"""flatten(collect_set(
            IF(outcome = 'updated', array_append(stored_in, {partition_expr}), NULL)))""",
        size=key_bytes_sql("fill_id", where="outcome = 'updated'"),
    )
    updated_ids = KeySet(
        resolved.where("outcome = 'updated'").select("fill_id"), metrics["size"]
    )
    upserts = resolved.where("outcome != 'ignored'").selectExpr(*silver.schema.names)
    return MergePlan(
        metrics["inserted"],
        metrics["updated"],
        metrics["ignored"],
        lake,
        PartitionRewrite(
            silver, set(metrics["rewritten"]), metrics["entered"], updated_ids, upserts
        ),
        updated_ids.rows_in(matched),
        new_basis,
    )


def merge_into_silver(
    lake: Lakehouse, raw: DataFrame, drugs: DataFrame, prescribers: DataFrame
) -> MergePlan:
    """Merge a batch of raw claims into silver. The merge is idempotent."""
    plan = plan_merge(lake, raw, drugs, prescribers)
    plan.apply()
    return plan


def release_quarantine(lake: Lakehouse, prescribers: DataFrame) -> DataFrame:
    """Move quarantined claims whose prescriber is now known into the clean table, and return them.

    Claims are appended before they are removed from quarantine, so an interruption loses no data.
    """
    quarantined = lake.silver_fills.read().where("status = 'quarantined'")
    prescriber_ids = prescribers.select("prescriber_id").distinct()
    released, metrics = checkpoint_with_metrics(
        semi_join(quarantined, prescriber_ids),
        claims="count(*)",
        size=key_bytes_sql("fill_id"),
    )
    if metrics["claims"]:
        _clear_reference_basis(lake)
        released_ids = broadcast_if_small(released.select("fill_id"), metrics["size"])
        clean_ids = lake.clean_fills.read_or_empty().select("fill_id")
        already_clean_ids = semi_join(clean_ids, released_ids, match_nulls=True)
        to_append = anti_join(released, already_clean_ids, match_nulls=True)
        status_columns = {
            "status": lit("clean"),
            "quarantine_reason": lit(None).cast("string"),
        }
        lake.silver_fills.append(to_append.withColumns(status_columns))
        remaining = anti_join(quarantined, prescriber_ids)
        lake.silver_fills.replace_partitions(remaining, {"status": ["quarantined"]})
    log.info("Released %d claims from quarantine", metrics["claims"])
    return released.selectExpr(*CLEAN_FILLS.names)


def to_silver_rows(
    lake: Lakehouse,
    deduped: DataFrame,
    drugs: DataFrame,
    prescribers: DataFrame,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Run ``validate_deduped_fills`` and add silver layout columns. Extra columns pass through."""
    partition_columns = {
        "status": expr("IF(quarantine_reason IS NULL, 'clean', 'quarantined')")
    }
    if lake.mergeable:
        deduped = deduped.withColumn("as_received", struct(*RECEIVED_TEXT.names))
        partition_columns["month_key"] = month_key("fill_date_parsed")
        partition_columns["id_bucket"] = expr(
            f"int(pmod(xxhash64(fill_id), {lake.id_buckets}))"
        )
    return validate_deduped_fills(deduped, drugs, prescribers, raw).withColumns(
        partition_columns
    )


def correct_silver(lake: Lakehouse, claims: DataFrame) -> None:
    """Upsert ``to_silver_rows`` output into silver. A null ``status`` deletes the claim."""
    _clear_reference_basis(lake)
    upsert(lake.silver_fills, claims, "fill_id", delete_if="status IS NULL")


def _hash_reference_data(drugs: DataFrame, prescribers: DataFrame) -> int:
    """Hash the drug and prescriber fields that claims and their measures depend on."""
    drug_columns = ", ".join(["ndc", "drug_name", *DRUG_ATTRIBUTES.names])
    records = dedupe_dimension(drugs, "ndc").selectExpr(
        f"to_json(struct({drug_columns})) AS fact"
    )
    records = records.union(prescribers.select("prescriber_id").distinct())
    return records.selectExpr("coalesce(bit_xor(xxhash64(fact)), 0)").first()[0]


def _clear_reference_basis(lake: Lakehouse) -> None:
    basis = lake.merge_basis
    if basis.exists():
        basis.overwrite(create_small_df(lake.spark, [], basis.schema))


def _find_stale_claims(
    silver: Table, drugs: DataFrame, prescribers: DataFrame
) -> DataFrame:
    """Return the raw rows of existing claims whose drug name or quarantine reason is stale."""
    existing = silver.read()
    result_expr = "struct(drug_name, quarantine_reason)"
    projected = existing.selectExpr(
        "fill_id", "ndc", "prescriber_id", f"{result_expr} AS before"
    )
    revalidated = with_quarantine_reason(
        standardize_drug_name(projected, drugs), prescribers
    )
    stale = _read_stored_claims(
        silver, existing, revalidated.where(f"NOT (before <=> {result_expr})")
    )
    return stale.selectExpr(*_RAW_COLUMN_EXPRS, "'outdated' AS origin")


def _read_stored_claims(
    silver: Table, existing: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the existing rows for ``claims``. Only partitions with their ids are read in full."""
    matched = semi_join(existing, claims.select("fill_id").distinct(), match_nulls=True)
    matched, metrics = checkpoint_with_metrics(
        matched.select("fill_id", *silver.partition_by),
        partitions=f"collect_set({silver.partition_name()})",
        size=key_bytes_sql("fill_id"),
    )
    matched_ids = KeySet(matched.select("fill_id"), metrics["size"])
    partition_rows = existing.where(silver.in_partitions(metrics["partitions"]))
    return checkpoint(matched_ids.rows_in(partition_rows))


def _resolve_claim_versions(
    versions: DataFrame, matched: DataFrame, partition_expr: str
) -> DataFrame:
    """Return the latest raw row per claim, with its ``outcome`` and ``stored_in`` partitions."""
    duplicate_filter = Sieve.of_repeats(versions.select("fill_id"))
    candidates = duplicate_filter.caught(versions)
    unique = duplicate_filter.passed(versions)
    latest = keep_latest_fills(
        candidates, last_ties=["origin != 'outdated'", "origin != 'stored'"]
    )
    partitions = matched.groupBy("fill_id").agg(
        *aliased_exprs(stored_in=f"collect_list({partition_expr})")
    )
    # A claim is stored twice only after an interrupted commit. Rewriting it removes the duplicate.
    outcome_expr = """CASE WHEN stored_in IS NULL THEN 'inserted'
                      WHEN origin = 'stored' AND size(stored_in) = 1 THEN 'ignored'
                      ELSE 'updated' END"""
    resolved = _repartition_by_month(
        lookup(latest, partitions, "fill_id", match_nulls=True)
    )
    resolved = resolved.unionByName(unique, allowMissingColumns=True)
    return resolved.withColumn("outcome", expr(outcome_expr)).drop("origin")


def _repartition_by_month(raw: DataFrame) -> DataFrame:
    """Rebalance raw claims by month so that tasks don't write small files to every partition."""
    with_date = raw.withColumn("_filled_at", parse_fill_date("fill_date"))
    with_month = with_date.withColumn("_month", month_key("_filled_at")).drop(
        "_filled_at"
    )
    return with_month.hint("rebalance", "_month").drop("_month")
