"""Ingestion from APIs that use offset-based pagination."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from claimsflow.functions.dates import instant, to_micros
from claimsflow.schemas import INT, LABEL_PAGES, TEXT, schema
from claimsflow.session import checkpoint, create_small_df

# Takes an offset and a page size, and returns the HTTP status and response body.
FetchPage = Callable[[int, int], tuple[int, str]]

WEB_SCHEMES = ("http://", "https://")

_RESPONSE_SCHEMA = schema(page_skip=INT, http_status=INT, body=TEXT)


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination settings. All records are fetched unless ``max_records`` is set."""

    page_size: int = 100
    max_records: int | None = None


def make_http_fetcher(url: str, timeout_seconds: float = 30) -> FetchPage:
    """Return a page fetcher that calls ``url`` with ``skip`` and ``limit`` query parameters."""

    def fetch(skip: int, limit: int) -> tuple[int, str]:
        page_url = (
            url
            + ("&" if "?" in url else "?")
            + urlencode({"skip": skip, "limit": limit})
        )
        try:
            response = urlopen(page_url, timeout=timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")

    return fetch


def pull_pages(
    spark: SparkSession,
    fetch: FetchPage,
    pulled_at: datetime,
    paging: PaginationConfig = PaginationConfig(),
    connections: int = 4,
) -> DataFrame:
    """Fetch API responses, one row per page, in the schema expected by ``plans.labels``.

    The first page provides the total record count. Executors fetch the rest with at most
    ``connections`` concurrent requests. Responses are checkpointed to avoid refetching downstream.
    """
    page_size = paging.page_size
    status, body = fetch(0, page_size)
    end_offset = _parse_total_records(body) if status == 200 else 0
    if paging.max_records is not None:
        end_offset = min(end_offset, paging.max_records)
    arrow_schema = to_arrow_schema(_RESPONSE_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in batch.column(0).to_pylist():
                response = (offset, *fetch(offset, page_size))
                yield pa.record_batch(
                    [[value] for value in response], schema=arrow_schema
                )

    first_page = create_small_df(
        spark, [{"page_skip": 0, "http_status": status, "body": body}], _RESPONSE_SCHEMA
    )
    offsets = spark.range(page_size, max(end_offset, page_size), page_size, connections)
    responses = checkpoint(
        first_page.unionByName(offsets.mapInArrow(fetch_partition, _RESPONSE_SCHEMA))
    )
    pull_metadata = {
        "pull_id": lit(to_micros(pulled_at)).cast("long"),
        "pulled_at": instant(pulled_at),
    }
    return responses.withColumns(pull_metadata).select(LABEL_PAGES.names)


@dataclass(frozen=True)
class PagedService:
    """A live paginated API source for the master load. Table names are URLs."""

    spark: SparkSession
    paging: PaginationConfig = PaginationConfig()

    def has_table(self, name: str) -> bool:
        """Return whether ``name`` is an HTTP(S) URL, without checking that it is reachable."""
        return name.startswith(WEB_SCHEMES)

    def columns(self, name: str) -> list[str]:
        """Return the column names produced by ``read``."""
        return list(LABEL_PAGES.names)

    def read(self, name: str, key: str | None = None) -> DataFrame:
        """Fetch the endpoint's pages, stamped with the current time."""
        return pull_pages(
            self.spark, make_http_fetcher(name), datetime.now(UTC), self.paging
        )


def _parse_total_records(body: str) -> int:
    try:
        return int(json.loads(body)["meta"]["results"]["total"])
    except (ValueError, TypeError, KeyError):
        return 0
