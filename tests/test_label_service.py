"""Test paginated label ingestion using a fake fetch function in place of the service."""

import io
import json
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from claimsflow.jobs.labels import (
    IngestCounts,
    get_bronze_labels_table,
    ingest_labels,
    load_labels,
    get_silver_labels_table,
)
from claimsflow.sources import paged_service
from claimsflow.sources.paged_service import (
    PaginationConfig,
    make_http_fetcher,
    pull_pages,
)
from tests.builders import utc
from tests.comparison import collect_sorted_tuples

NOW = utc("2025-01-01")


def make_fake_service(record_count, reported_total, failing_at=None, calls=None):
    def fetch(skip, limit):
        if calls:
            with open(calls, "a") as log:
                print(skip, file=log)
        if skip == failing_at:
            return 503, "busy"
        record_ids = range(record_count)[skip : skip + limit]
        labels = [
            {"openfda": {"product_ndc": [str(record_id)]}} for record_id in record_ids
        ]
        return 200, json.dumps(
            {"meta": {"results": {"total": reported_total}}, "results": labels}
        )

    return fetch


@pytest.mark.parametrize(
    ("records", "total", "max_records", "landed"),
    [
        (25, 25, None, 25),
        (25, 25, 13, 13),
        (25, None, None, 10),
        (25, 11, None, 20),
        (12, 90, None, 12),
    ],
)
def test_pagination_stops_at_total_max_records_or_empty_page(
    spark, lake, records, total, max_records, landed
):
    pagination = PaginationConfig(page_size=10, max_records=max_records)
    pages = pull_pages(spark, make_fake_service(records, total), NOW, pagination)
    assert ingest_labels(lake, pages, pagination) == IngestCounts(1, 0, landed)
    ndcs = get_bronze_labels_table(lake).read().selectExpr("int(ndc)")
    assert collect_sorted_tuples(ndcs) == [(record_id,) for record_id in range(landed)]


def test_each_page_is_fetched_once(spark, lake, tmp_path):
    call_log = tmp_path / "calls"
    ingest_labels(
        lake, pull_pages(spark, make_fake_service(350, 350, calls=str(call_log)), NOW)
    )
    assert sorted(call_log.read_text().split()) == ["0", "100", "200", "300"]


def test_failed_pull_is_reported_and_ingests_no_labels(spark, lake):
    successful_pull = pull_pages(spark, make_fake_service(5, 5), NOW)
    failed_pull = pull_pages(
        spark, make_fake_service(300, 300, failing_at=200), utc("2025-02-01")
    )
    assert ingest_labels(lake, successful_pull.union(failed_pull)) == IngestCounts(
        pulls=2, failed_pulls=1, labels=5
    )


def test_outage_preserves_stored_labels(spark, lake):
    ingest_labels(lake, pull_pages(spark, make_fake_service(5, 5), NOW))
    failed_pull = pull_pages(
        spark, make_fake_service(5, 5, failing_at=0), utc("2025-02-01")
    )
    assert ingest_labels(lake, failed_pull) == IngestCounts(
        pulls=1, failed_pulls=1, labels=5
    )
    assert get_bronze_labels_table(lake).read().count() == 5


@pytest.mark.parametrize("junk", ["junk", 7, [1]])
def test_non_object_record_does_not_stop_pagination(spark, lake, junk):
    def fetch(skip, limit):
        labels = [{"openfda": {"product_ndc": [str(skip)]}}, *[junk] * (skip == 100)]
        return 200, json.dumps({"meta": {"results": {"total": 300}}, "results": labels})

    assert ingest_labels(lake, pull_pages(spark, fetch, NOW)) == IngestCounts(1, 0, 4)
    bronze_rows = collect_sorted_tuples(
        get_bronze_labels_table(lake).read().select("ndc", "_raw_json")
    )
    assert [ndc for ndc, _ in bronze_rows] == ["0", "100", "200", None]
    assert json.loads(bronze_rows[-1][1]) == junk


def test_ndc_missing_from_later_pull_retains_latest_label(spark, lake):
    load_labels(lake, pull_pages(spark, make_fake_service(2, 2), NOW))
    load_labels(lake, pull_pages(spark, make_fake_service(1, 1), utc("2025-02-01")))
    silver_rows = collect_sorted_tuples(
        get_silver_labels_table(lake).read().select("ndc", "_ingested_at")
    )
    assert [(ndc, ingested_at.month) for ndc, ingested_at in silver_rows] == [
        ("0", 2),
        ("1", 1),
    ]


def test_http_fetcher_returns_status_and_body_for_success_and_error(monkeypatch):
    def fake_urlopen(url, timeout):
        if "skip=0" in url:
            return addinfourl(io.BytesIO(f"é {url} {timeout}".encode()), {}, url, 200)
        raise HTTPError(url, 404, "", {}, io.BytesIO(b"past the end"))

    monkeypatch.setattr(paged_service, "urlopen", fake_urlopen)
    fetch = make_http_fetcher("https://labels.example/all?lang=en")
    assert fetch(0, 50) == (
        200,
        "é https://labels.example/all?lang=en&skip=0&limit=50 30",
    )
    assert fetch(50, 50) == (404, "past the end")
