"""Tests that jobs avoid shuffling unique claims, given many wide rows with few duplicates."""

import random
from dataclasses import replace

import pytest

from claimsflow.audits.raw_claims import resubmitted_claims
from claimsflow.jobs import fills_load, gold
from claimsflow.jobs.bootstrap import cleanse_source, import_claims
from claimsflow.jobs.silver_fills import merge_into_silver, rebuild_silver
from claimsflow.jobs.withdrawal import withdraw_drop
from claimsflow.operators import sieve
from claimsflow.operators.diff import diff_rows
from claimsflow.plans.star import build_fact
from claimsflow.schemas import RAW_FILLS
from claimsflow.session import setting, create_small_df
from claimsflow.sources.folder import SourceFolder
from claimsflow.sources.landing import LandingFolder
from claimsflow.streaming import claim_files
from tests.builders import (
    DRUG_ROWS,
    PRESCRIBER_ROWS,
    claim,
    make_df,
    write_drop,
    write_sources,
)
from tests.comparison import collect_sorted_tuples
from tests.faults import stopping_at
from tests.workload import workload

CLAIMS, CORRECTED, WIDTH = 4_000, 200, 1_000
TOTAL_CLAIM_BYTES = CLAIMS * WIDTH
EXPECTED_TOTAL_PAID = 10 * CLAIMS + 10 * CORRECTED

# Pad each claim with random text that resists compression.
FIRST_BATCH = [
    claim(
        f"F{n}", channel=random.Random(n).randbytes(WIDTH // 2).hex(), drop_name="first"
    )
    for n in range(CLAIMS)
]
CORRECTION_FIELDS = {
    "_ingested_at": "2025-07-01T00:00:00",
    "plan_paid_amount": "20.00",
    "drop_name": "second",
}
SECOND_BATCH = [row | CORRECTION_FIELDS for row in FIRST_BATCH[:CORRECTED]]


@pytest.fixture(autouse=True)
def too_many_corrections_to_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
        yield


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    tables = {
        "fills_raw": FIRST_BATCH + SECOND_BATCH,
        "drugs": DRUG_ROWS,
        "prescribers": PRESCRIBER_ROWS,
    }
    return SourceFolder(spark, write_sources(tmp_path_factory.mktemp("wide"), **tables))


def totals(table):
    return tuple(table.read().selectExpr("count(*)", "sum(plan_paid_amount)").first())


@pytest.mark.parametrize("words", [1, 1024])
def test_key_set_is_exact_even_when_prefilter_is_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(300).selectExpr("id", "nullif(id, 0) AS key")
    key_set = sieve.KeySet(spark.range(100).selectExpr("int(nullif(id, 0)) AS key"))
    assert sorted(row.id for row in key_set.rows_in(df).collect()) == [*range(100)]
    assert sorted(row.id for row in key_set.rows_outside(df).collect()) == [
        *range(100, 300)
    ]


def test_withdrawal_shuffles_only_affected_claims(
    spark, mergeable_lake, source, drugs, prescribers
):
    lake = mergeable_lake
    import_claims(lake, source)
    cleanse_source(lake, source)
    gold.publish_fact(lake, build_fact(gold.read_clean_fills(lake), drugs))
    with workload(spark) as metrics:
        assert withdraw_drop(lake, "second", drugs, prescribers).count() == CORRECTED
    assert totals(lake.clean_fills) == totals(lake.fact_fills) == (CLAIMS, 10 * CLAIMS)
    assert metrics.bytes_shuffled < 1.5 * TOTAL_CLAIM_BYTES


@pytest.fixture
def landing(spark, tmp_path):
    for name, rows in {"first": FIRST_BATCH, "second": SECOND_BATCH}.items():
        csv_rows = [
            {field: row[field] for field in row if field != "drop_name"} for row in rows
        ]
        write_drop(tmp_path / "landing" / f"{name}.csv", "2025-07-02", csv_rows)
    return LandingFolder(spark, str(tmp_path / "landing"))


def test_streaming_load_shuffles_claims_only_on_write(
    spark, mergeable_lake, landing, lookups
):
    with workload(spark) as metrics:
        claim_files.load_fill_drops(
            mergeable_lake, landing.stream(), *lookups
        ).awaitTermination()
    assert totals(mergeable_lake.clean_fills) == (CLAIMS, EXPECTED_TOTAL_PAID)
    assert metrics.bytes_shuffled < 1.5 * TOTAL_CLAIM_BYTES


def test_diff_shuffles_only_changed_rows(spark, source):
    old_df = source.read("fills_raw").where("drop_name = 'first'")
    new_df = old_df.where("fill_id != 'F1'").replace("F2", "new", "fill_id")
    with workload(spark) as metrics:
        changes = collect_sorted_tuples(
            diff_rows(old_df, new_df, "fill_id").select("fill_id", "change_type")
        )
    assert changes == [("F1", "delete"), ("F2", "delete"), ("new", "insert")]
    assert metrics.bytes_shuffled < 0.5 * TOTAL_CLAIM_BYTES


def test_diff_detects_value_moved_to_null_column(spark):
    schema = "key int, one string, other string"
    old_df = make_df(spark, schema, [(1, "x", None), (2, None, None)])
    new_df = make_df(spark, schema, [(1, None, "x"), (2, None, None)])
    assert collect_sorted_tuples(
        diff_rows(old_df, new_df, "key").select("key", "change_type")
    ) == [(1, "update")]


def test_load_shuffles_only_duplicate_claims(spark, lake, landing, lookups):
    with workload(spark) as metrics:
        fills_load.load_fills(lake, landing, *lookups)
    assert totals(lake.clean_fills) == (CLAIMS, EXPECTED_TOTAL_PAID)
    assert metrics.bytes_shuffled < 0.5 * TOTAL_CLAIM_BYTES


def test_class_measures_stream_shuffles_claims_only_on_write(
    spark, mergeable_lake, landing, lookups
):
    with workload(spark) as metrics:
        query = claim_files.track_class_measures(
            mergeable_lake, landing.stream(), *lookups
        )
        query.awaitTermination()
    measures_df = claim_files.CLASS_MEASURES.read(mergeable_lake)
    assert collect_sorted_tuples(
        measures_df.select("total_fills", "total_plan_paid")
    ) == [(CLAIMS, EXPECTED_TOTAL_PAID)]
    assert metrics.bytes_shuffled < 1.5 * TOTAL_CLAIM_BYTES


def test_resubmission_audit_shuffles_only_duplicate_claims(spark, source):
    with workload(spark) as metrics:
        resubmissions = resubmitted_claims(source.read("fills_raw")).collect()
    actual = [
        (row.versions, row.kept_plan_paid, row.removed_plan_paid)
        for row in resubmissions
    ]
    assert actual == [(2, 20, 10)] * CORRECTED
    assert metrics.bytes_shuffled < 0.5 * TOTAL_CLAIM_BYTES


def test_merge_shuffles_only_affected_claims(
    spark, mergeable_lake, source, drugs, prescribers
):
    raw_df = source.read("fills_raw")
    initial_df = raw_df.where("drop_name = 'first'")
    corrections_df = raw_df.where("drop_name = 'second'")
    merge_into_silver(mergeable_lake, initial_df, drugs, prescribers)
    with workload(spark) as metrics:
        assert (
            merge_into_silver(
                mergeable_lake, corrections_df, drugs, prescribers
            ).updated
            == CORRECTED
        )
    assert totals(mergeable_lake.clean_fills) == (CLAIMS, EXPECTED_TOTAL_PAID)
    assert metrics.bytes_shuffled < TOTAL_CLAIM_BYTES


def test_restarted_load_shuffles_only_duplicate_claims(spark, lake, landing, lookups):
    with stopping_at(fills_load, "rebuild_silver"):
        fills_load.load_fills(lake, landing, *lookups)
    with workload(spark) as metrics:
        assert fills_load.load_fills(lake, landing, *lookups).landed.rows_appended == 0
    assert totals(lake.clean_fills) == (CLAIMS, EXPECTED_TOTAL_PAID)
    assert metrics.bytes_shuffled < 0.5 * TOTAL_CLAIM_BYTES


def test_build_shuffles_claims_only_to_partition_by_month(spark, lake, source, drugs):
    with workload(spark) as metrics:
        cleanse_source(lake, source)
        gold.publish_fact(lake, build_fact(gold.read_clean_fills(lake), drugs))
    assert totals(lake.fact_fills) == (CLAIMS, EXPECTED_TOTAL_PAID)
    assert metrics.bytes_shuffled < 1.5 * TOTAL_CLAIM_BYTES


@pytest.fixture(scope="module")
def many_prescribers(spark, tmp_path_factory):
    extra_rows = [
        {"prescriber_id": random.Random(n).randbytes(16).hex()} for n in range(5_000)
    ]
    source_dir = write_sources(
        tmp_path_factory.mktemp("many"), prescribers=[*PRESCRIBER_ROWS, *extra_rows]
    )
    return SourceFolder(spark, source_dir).table("prescribers")


def test_prescriber_lookup_does_not_shuffle_claims(
    spark, lake, landing, lookups, many_prescribers
):
    with workload(spark) as metrics:
        fills_load.load_fills(lake, landing, lookups[0], many_prescribers)
    assert totals(lake.clean_fills) == (CLAIMS, EXPECTED_TOTAL_PAID)
    assert metrics.bytes_shuffled < 0.5 * TOTAL_CLAIM_BYTES


@pytest.mark.parametrize("words", [1, 1024])
def test_quarantine_is_exact_with_large_prescriber_dimension(
    spark, monkeypatch, lake, drugs, many_prescribers, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    orphans = [claim(f"orphan{n:03}", prescriber_id=f"gone{n}") for n in range(100)]
    reassigned_versions = [
        claim("moved"),
        claim("moved", prescriber_id="gone", **CORRECTION_FIELDS),
    ]
    rows = [
        claim("sound"),
        claim("blank", prescriber_id=""),
        *reassigned_versions,
        *orphans,
    ]
    rebuild_silver(
        lake, create_small_df(spark, rows, RAW_FILLS), drugs, many_prescribers.read()
    )
    assert collect_sorted_tuples(lake.clean_fills.read().select("fill_id")) == [
        ("sound",)
    ]
    assert collect_sorted_tuples(
        lake.quarantined_fills.read().select("fill_id", "quarantine_reason")
    ) == [
        ("blank", "null_key"),
        ("moved", "orphan_key"),
        *((row["fill_id"], "orphan_key") for row in orphans),
    ]


BULK, STRAYS, BULK_WIDTH = 72_000, 6, 256


@pytest.fixture(scope="module")
def bulk(spark, tmp_path_factory):
    """Return unsorted claims across six months, plus a few in a seventh, padded with random text."""
    rows = (
        claim(
            f"F{n}",
            fill_date="2020-01-07" if n < STRAYS else f"2025-0{1 + n % 6}-07",
            channel=random.Random(n).randbytes(BULK_WIDTH // 2).hex(),
        )
        for n in range(BULK)
    )
    source_dir = write_sources(tmp_path_factory.mktemp("bulk"), fills_raw=rows)
    return SourceFolder(spark, source_dir).read("fills_raw")


def test_large_batch_is_merged_without_full_shuffle(
    spark, mergeable_lake, bulk, drugs, many_prescribers
):
    lake = replace(mergeable_lake, id_buckets=1)
    prescribers_df = many_prescribers.read()
    existing_claims = [
        claim("stays"),
        claim("F9", plan_paid_amount="1", _ingested_at="2025-01-01T00:00:00"),
    ]
    merge_into_silver(
        lake, create_small_df(spark, existing_claims, RAW_FILLS), drugs, prescribers_df
    )
    with workload(spark) as metrics:
        result = merge_into_silver(lake, bulk, drugs, prescribers_df)
    assert (result.inserted, result.updated, result.ignored) == (BULK - 1, 1, 0)
    assert totals(lake.clean_fills) == (BULK + 1, 10 * (BULK + 1))
    assert lake.clean_fills.read().where("month_key = 202001").count() == STRAYS
    assert metrics.bytes_shuffled < 0.5 * BULK * BULK_WIDTH


def test_large_fact_table_is_published_without_full_shuffle(
    spark, lake, bulk, drugs, prescribers
):
    rebuild_silver(lake, bulk, drugs, prescribers)
    with workload(spark) as metrics:
        assert (
            gold.publish_fact(lake, build_fact(gold.read_clean_fills(lake), drugs))
            == BULK
        )
    assert totals(lake.fact_fills) == (BULK, 10 * BULK)
    assert lake.fact_fills.read().where("month_key = 202001").count() == STRAYS
    assert metrics.bytes_shuffled < 0.1 * BULK * BULK_WIDTH
