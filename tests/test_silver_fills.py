from decimal import Decimal
from random import Random

import pytest

from claimsflow.jobs import silver_fills
from claimsflow.jobs.silver_fills import SilverCounts, merge_into_silver, rebuild_silver
from claimsflow.plans.fills import (
    dedupe_fills,
    parse_fill_dates,
    validate_fills,
    split_quarantine,
)
from claimsflow.schemas import QUARANTINED_FILLS
from claimsflow.sources.folder import SourceFolder
from claimsflow.sources.table import Table
from tests.builders import claim, list_parquet_files, make_raw_fills_df
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples
from tests.faults import stopping_at

LATER_TIMESTAMP = "2025-04-01T00:00:00"


def read_silver_fills(lake):
    return lake.silver_fills.read().select(*QUARANTINED_FILLS.names, "status")


def test_dedupe_keeps_latest_ingested_row_and_breaks_ties_lexicographically(spark):
    raw_df = make_raw_fills_df(
        spark,
        claim("corrected", plan_paid_amount="1"),
        claim("corrected", plan_paid_amount="2", _ingested_at=LATER_TIMESTAMP),
        claim("corrected", plan_paid_amount="0", _ingested_at="2099-02-30T00:00:00"),
        claim("tied", plan_paid_amount="9"),
        claim("tied", plan_paid_amount="10"),
        claim("tied", plan_paid_amount=""),
    )
    deduped_df = dedupe_fills(raw_df).select("fill_id", "plan_paid_amount")
    assert collect_sorted_tuples(deduped_df) == [("corrected", "2"), ("tied", "10")]


def test_parse_fill_dates_replaces_string_column(spark):
    parsed_df = parse_fill_dates(
        make_raw_fills_df(spark, claim("F1")).select("fill_date")
    )
    assert parsed_df.dtypes == [("fill_date_parsed", "timestamp")]


def test_quarantine_depends_only_on_prescriber_of_latest_version(
    spark, drugs, prescribers
):
    raw_df = make_raw_fills_df(
        spark,
        claim("faulty", ndc="unknown", fill_date="?", patient_id=None),
        claim("sound", drug_name="LOWERIN"),
        claim("blank", prescriber_id=""),
        claim("recased"),
        claim("recased", prescriber_id="dr1", _ingested_at=LATER_TIMESTAMP),
    )
    validated_df = validate_fills(
        raw_df, drugs.union(drugs), prescribers.union(prescribers)
    )
    clean_df, quarantined_df = split_quarantine(validated_df)
    assert collect_sorted_tuples(clean_df.select("fill_id", "drug_name")) == [
        ("faulty", None),
        ("sound", "Lowerin"),
    ]
    reasons_df = quarantined_df.select("fill_id", "quarantine_reason")
    assert collect_sorted_tuples(reasons_df) == [
        ("blank", "null_key"),
        ("recased", "orphan_key"),
    ]


def test_rebuild_overwrites_clean_and_quarantine_tables(
    spark, lake, drugs, prescribers
):
    raw_df = make_raw_fills_df(
        spark, claim("F1"), claim("F1"), claim("F2", prescriber_id=None)
    )
    for _ in range(2):
        assert rebuild_silver(lake, raw_df, drugs, prescribers) == SilverCounts(
            1, 1, "success"
        )
        assert silver_fills.count_silver(lake) == SilverCounts(1, 1)
    rebuild_silver(lake, make_raw_fills_df(spark, claim("F3")), drugs, prescribers)
    assert collect_sorted_tuples(lake.clean_fills.read().select("fill_id")) == [("F3",)]
    assert lake.quarantined_fills.read().isEmpty()


def test_merge_moves_claims_between_tables_and_month_partitions(
    spark, mergeable_lake, drugs, prescribers
):
    lake = mergeable_lake
    initial_claims = [
        claim("moves"),
        claim("falls"),
        claim("rises", prescriber_id=None),
        claim("stays"),
    ]
    unchanged_claim = claim("idle", fill_date="2024-01-01")
    merge_into_silver(
        lake,
        make_raw_fills_df(spark, *initial_claims, unchanged_claim),
        drugs,
        prescribers,
    )
    unchanged_files = list_parquet_files(f"{lake.clean_fills.path}/month_key=202401")

    updates_df = make_raw_fills_df(
        spark,
        claim("moves", fill_date="2025-02-01", _ingested_at=LATER_TIMESTAMP),
        claim("falls", prescriber_id="DR9", _ingested_at=LATER_TIMESTAMP),
        claim("rises", _ingested_at=LATER_TIMESTAMP),
        claim("stays", plan_paid_amount="99", _ingested_at="2025-01-01T00:00:00"),
        claim("new"),
        unchanged_claim,
    )
    result = merge_into_silver(lake, updates_df, drugs, prescribers)
    assert (result.inserted, result.updated, result.ignored) == (1, 3, 2)
    assert collect_sorted_tuples(
        lake.silver_fills.read().select("fill_id", "status", "month_key")
    ) == [
        ("falls", "quarantined", 202503),
        ("idle", "clean", 202401),
        ("moves", "clean", 202502),
        ("new", "clean", 202503),
        ("rises", "clean", 202503),
        ("stays", "clean", 202503),
    ]
    assert collect_sorted_tuples(
        read_silver_fills(lake).select("plan_paid_amount").distinct()
    ) == [(Decimal(10),)]
    assert (
        list_parquet_files(f"{lake.clean_fills.path}/month_key=202401")
        == unchanged_files
    )

    all_files = list_parquet_files(lake.root)
    assert merge_into_silver(lake, updates_df, drugs, prescribers).ignored == 6
    assert list_parquet_files(lake.root) == all_files


def test_merging_random_batches_matches_full_rebuild(
    spark, lake, mergeable_lake, awkward_dir
):
    source = SourceFolder(spark, awkward_dir)
    raw_df, *lookups = map(source.read, ("fills_raw", "drugs", "prescribers"))
    rows = collect_records(raw_df)
    Random(0).shuffle(rows)
    for batch_index in range(3):
        merge_into_silver(
            mergeable_lake, make_raw_fills_df(spark, *rows[batch_index::3]), *lookups
        )
    rebuild_silver(lake, raw_df, *lookups)
    assert_same_rows(read_silver_fills(mergeable_lake), read_silver_fills(lake))


def test_merge_retry_recovers_from_partial_commit(
    spark, mergeable_lake, drugs, prescribers
):
    lake = mergeable_lake
    merge_into_silver(lake, make_raw_fills_df(spark, claim("F1")), drugs, prescribers)
    correction_df = make_raw_fills_df(
        spark, claim("F1", fill_date="2025-02-01", _ingested_at=LATER_TIMESTAMP)
    )
    added_df = silver_fills.plan_merge(
        lake, correction_df, drugs, prescribers
    ).rewrite.added
    lake.silver_fills.replace_partitions(added_df, {"month_key": [202502]})
    assert lake.clean_fills.read().count() == 2

    merge_into_silver(lake, correction_df, drugs, prescribers)
    assert collect_sorted_tuples(
        lake.clean_fills.read().select("fill_id", "month_key")
    ) == [("F1", 202502)]


def test_new_claims_are_appended_once_and_correction_rewrites_one_bucket(
    spark, mergeable_lake, drugs, prescribers
):
    def merge_and_count_written(*claims):
        batch_df = make_raw_fills_df(spark, *claims)
        return silver_fills.plan_merge(
            mergeable_lake, batch_df, drugs, prescribers
        ).apply()

    assert merge_and_count_written(*(claim(f"F{n}") for n in range(200))) == 200
    files_before = list_parquet_files(mergeable_lake.root)
    with stopping_at(Table, "append", after_it=True):
        merge_and_count_written(claim("new"))
    assert merge_and_count_written(claim("new"), claim("newer")) == 1
    assert files_before < list_parquet_files(mergeable_lake.root)
    assert (
        merge_and_count_written(
            claim("F1", days_supply="7", _ingested_at=LATER_TIMESTAMP)
        )
        < 70
    )
    assert mergeable_lake.clean_fills.read().count() == 202


def test_merge_applies_dimension_changes_to_existing_claims(
    spark, lake, mergeable_lake, drugs, prescribers
):
    existing_claims = [
        claim("renamed"),
        claim("struck off", prescriber_id="DR2", ndc="opioid"),
    ]
    existing_claims += [
        claim("admitted", prescriber_id="DR9"),
        claim("same", ndc="opioid"),
    ]
    merge_into_silver(
        mergeable_lake, make_raw_fills_df(spark, *existing_claims), drugs, prescribers
    )
    updated_dims = drugs.replace("Lowerin", "Lowerin XR"), prescribers.replace(
        "DR2", "DR9"
    )
    with stopping_at(Table, "replace_named", after_it=True):
        merge_into_silver(
            mergeable_lake, make_raw_fills_df(spark, claim("new")), *updated_dims
        )
    result = merge_into_silver(
        mergeable_lake, make_raw_fills_df(spark, claim("new")), *updated_dims
    )
    assert (result.inserted, result.updated, result.ignored) == (1, 3, 0)
    rebuild_silver(
        lake, make_raw_fills_df(spark, *existing_claims, claim("new")), *updated_dims
    )
    assert_same_rows(read_silver_fills(mergeable_lake), read_silver_fills(lake))


def test_merge_requires_mergeable_lakehouse(spark, lake, drugs, prescribers):
    with pytest.raises(ValueError, match="mergeable"):
        merge_into_silver(
            lake, make_raw_fills_df(spark, claim("F1")), drugs, prescribers
        )


@pytest.mark.parametrize("layout", ["lake", "mergeable_lake"])
def test_quarantine_release_moves_each_claim_once_after_failure(
    request, spark, drugs, prescribers, layout
):
    lake = request.getfixturevalue(layout)
    prescriber_ids = {"known": "DR1", "awaited": "DR2", "unknown": "DR9", "blank": None}
    raw_df = make_raw_fills_df(
        spark,
        *(claim(fill_id, prescriber_id=pid) for fill_id, pid in prescriber_ids.items()),
    )
    rebuild_silver(lake, raw_df, drugs, prescribers.where("prescriber_id = 'DR1'"))

    with stopping_at(Table, "replace_partitions"):
        silver_fills.release_quarantine(lake, prescribers)
    released_df = silver_fills.release_quarantine(lake, prescribers)
    assert collect_sorted_tuples(released_df.select("fill_id")) == [("awaited",)]
    assert silver_fills.release_quarantine(lake, prescribers).isEmpty()

    after_release = read_silver_fills(lake).toArrow()
    rebuild_silver(lake, raw_df, drugs, prescribers)
    assert_same_rows(after_release, read_silver_fills(lake))
