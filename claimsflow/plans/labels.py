"""Drug labels: flatten paginated label service responses into one row per NDC."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, greatest, isnotnull, least, lit
from pyspark.sql.types import ArrayType

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.functions.text import normalized_name
from claimsflow.operators.dedupe import ascending, drop_copies, latest_per_key
from claimsflow.operators.joins import lookup
from claimsflow.operators.json_objects import with_json_object
from claimsflow.schemas import LABELS, TEXT, schema
from claimsflow.session import checkpoint
from claimsflow.sources.paged_service import PaginationConfig

# The flattened ``warnings`` column is truncated to this length. ``_raw_json`` keeps the full text.
MAX_WARNINGS_LENGTH = 2000

# Maps each output column to the array in a label's ``openfda`` object whose first element it takes.
OPENFDA_FIELDS = {
    "ndc": "product_ndc",
    "brand_name": "brand_name",
    "generic_name": "generic_name",
    "manufacturer_name": "manufacturer_name",
    "route": "route",
}

_TEXT_ARRAY = ArrayType(TEXT)
_LABEL_SCHEMA = schema(
    openfda=schema(**dict.fromkeys(OPENFDA_FIELDS.values(), _TEXT_ARRAY)),
    warnings=_TEXT_ARRAY,
)


def evaluate_pulls(
    pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Compute the end offset and success status of each pull.

    A pull starts at offset 0 and advances by ``page_size`` while below the total reported by the
    first page, stopping early if a later page is empty. It fails if any page in that range is
    missing or invalid. Only counts are needed, so a pull's pages are never gathered in one task.

    Columns: ``pull_id``, ``pulled_at``, ``announced_total``, ``end_skip`` (exclusive end offset),
    ``pages_needed``, ``good_pages``, ``records`` on those pages, and ``succeeded``.
    """
    summaries = _summarize_pages(pages, pagination)
    pull_stats = summaries.groupBy("pull_id").agg(
        *aliased_exprs(
            first_at="max(pulled_at) FILTER (WHERE page_skip = 0)",
            announced_total="coalesce(max(total) FILTER (WHERE page_skip = 0 AND is_good), 0)",
            first_empty="min(page_skip) FILTER (WHERE page_skip > 0 AND is_good AND records = 0)",
        )
    )
    end_offset = least("announced_total", "first_empty", lit(pagination.max_records))
    pulls = pull_stats.withColumn("end_skip", greatest(end_offset, lit(1)))
    valid_in_range_sql = "is_good AND page_skip < end_skip"
    return (
        lookup(summaries, pulls, "pull_id")
        .groupBy("pull_id")
        .agg(
            *aliased_exprs(
                pulled_at="max(first_at)",
                announced_total="max(announced_total)",
                end_skip="max(end_skip)",
                pages_needed=f"(max(end_skip) - 1) DIV {pagination.page_size} + 1",
                good_pages=f"count_if({valid_in_range_sql})",
                records=f"sum(IF({valid_in_range_sql}, records, 0))",
            )
        )
        .withColumn("succeeded", expr("good_pages = pages_needed"))
    )


def flatten_labels(
    pages: DataFrame,
    pulls: DataFrame,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Flatten the in-range pages of successful ``pulls`` into one row per label.

    Each label's ``_ingested_at`` is the timestamp of its pull's first page.
    """
    pull_bounds = pulls.where("succeeded").selectExpr(
        "pull_id", "end_skip", "pulled_at AS _ingested_at"
    )
    in_range_sql = f"{_is_page_start(pagination)} AND page_skip < end_skip"
    pages_in_range = lookup(
        pages, pull_bounds, "pull_id", must_match=True, where=in_range_sql
    )
    records = _parse_page_body(
        drop_copies(pages_in_range, "pull_id", "page_skip")
    ).selectExpr("*", "posexplode(page.results) AS (page_index, _raw_json)")
    if pagination.max_records is not None:
        records = records.where(f"page_skip + page_index < {pagination.max_records}")
    warnings_sql = f"left(array_join(label.warnings, ' '), {MAX_WARNINGS_LENGTH})"
    # Parsing strips the quotes from a record that is a plain string, so it must be re-encoded.
    is_json_sql = "startswith(_raw_json, '{') OR try_parse_json(_raw_json) IS NOT NULL"
    return records.withColumn(
        "label", from_json("_raw_json", _LABEL_SCHEMA)
    ).selectExpr(
        "pull_id",
        "page_skip",
        "page_index",
        *(
            f"get(label.openfda.{source_field}, 0) AS {name}"
            for name, source_field in OPENFDA_FIELDS.items()
        ),
        f"IF(size(label.warnings) > 0, {warnings_sql}, NULL) AS warnings",
        f"IF({is_json_sql}, _raw_json, to_json(cast(_raw_json AS variant))) AS _raw_json",
        "_ingested_at",
    )


def latest_labels(labels: DataFrame, key: str = "ndc") -> DataFrame:
    """Return the most recently ingested label per key. Null keys are treated as one group."""
    tiebreakers = ["pull_id DESC", "page_skip", "page_index"]
    return latest_per_key(labels, [key], "_ingested_at", tiebreakers).selectExpr(
        *LABELS.names
    )


def blend_by_code(drugs: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join drugs to labels on an exact NDC match."""
    join_key = col("ndc")
    return _enrich_with_labels(
        drugs.withColumn("_match", join_key), labels.withColumn("_match", join_key)
    )


def blend_by_name(drugs: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join each drug to the latest label on the trimmed, case-insensitive generic name."""
    join_key = normalized_name("generic_name")
    keyed_labels = labels.withColumn("_match", join_key)
    deduped_labels = latest_per_key(
        keyed_labels, ["_match"], "_ingested_at", ascending(["ndc"])
    )
    return _enrich_with_labels(drugs.withColumn("_match", join_key), deduped_labels)


def _enrich_with_labels(drugs: DataFrame, labels: DataFrame) -> DataFrame:
    label_attributes = labels.selectExpr(
        "_match",
        "true AS matched",
        "ndc AS label_ndc",
        "brand_name",
        "manufacturer_name",
        "route",
        "warnings",
    )
    enriched = lookup(drugs, label_attributes, "_match").drop("_match")
    return enriched.withColumn("matched", isnotnull("matched"))


def _summarize_pages(pages: DataFrame, pagination: PaginationConfig) -> DataFrame:
    summaries = _parse_page_body(pages).selectExpr(
        "pull_id",
        "page_skip",
        "pulled_at",
        f"http_status = 200 AND page IS NOT NULL AND {_is_page_start(pagination)} AS is_good",
        "try_cast(page.meta.results.total AS bigint) AS total",
        "coalesce(array_size(page.results), 0) AS records",
    )
    return checkpoint(summaries.distinct())


def _parse_page_body(pages: DataFrame) -> DataFrame:
    # Read records as strings, which accept any JSON value, so a malformed one can't fail the page.
    page_schema = schema(meta=schema(results=schema(total=TEXT)), results=_TEXT_ARRAY)
    return with_json_object(pages, "body", page_schema, "page")


def _is_page_start(pagination: PaginationConfig) -> str:
    return f"page_skip >= 0 AND pmod(page_skip, {pagination.page_size}) = 0"
