from functools import partial

import pytest

from claimsflow.cli import main
from claimsflow.jobs import withdrawal
from claimsflow.jobs.bootstrap import build_lakehouse
from claimsflow.jobs.gold import get_star_table
from claimsflow.jobs.withdrawal import withdraw_drop
from claimsflow.lakehouse import Lakehouse
from claimsflow.session import run_concurrently
from claimsflow.sources.folder import SourceFolder
from tests.builders import (
    DRUG_ROWS,
    PRESCRIBER_ROWS,
    claim,
    list_parquet_files,
    write_sources,
)
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.faults import stopping_at

sound = partial(claim, drop_name="sound")
mistaken = partial(claim, drop_name="mistake")
correction = partial(
    mistaken, _ingested_at="2025-07-01T00:00:00", plan_paid_amount="20.00"
)

VALID_CLAIMS = [
    sound("copied"),
    sound("newer", _ingested_at="2025-08-01T00:00:00"),
    sound("redated", fill_date="2024-01-15"),
    sound("released", prescriber_id="unknown"),
    sound("respelled"),
    sound("spoiled"),
    sound("untouched", fill_date="2024-06-01", drop_name="MISTAKE"),
]
ERRONEOUS_CLAIMS = [
    mistaken("copied", channel=""),
    correction("newer"),
    *[mistaken("only here", fill_date="2025-06-30")] * 2,
    correction("redated"),
    correction("released"),
    mistaken("respelled", plan_paid_amount="10.0"),
    correction("spoiled", prescriber_id=None),
]
EXPECTED_REPORT = [
    ("copied", 1, "unchanged", "clean", "clean", 10, 10),
    ("newer", 1, "unchanged", "clean", "clean", 10, 10),
    ("only here", 2, "removed", "clean", None, 10, None),
    ("redated", 1, "reverted", "clean", "clean", 20, 10),
    ("released", 1, "reverted", "clean", "quarantined", 20, 10),
    ("respelled", 1, "reverted", "clean", "clean", 10, 10),
    ("spoiled", 1, "reverted", "quarantined", "clean", 20, 10),
]


def build_actual_and_expected_lakes(spark, folder, mergeable):
    def build_lake(name, claims):
        tables = {
            "fills_raw": claims,
            "drugs": DRUG_ROWS,
            "prescribers": PRESCRIBER_ROWS,
        }
        lake = Lakehouse(spark, str(folder / name / "lake"), mergeable, temporary=True)
        build_lakehouse(
            lake, SourceFolder(spark, write_sources(folder / name, **tables))
        )
        return lake

    tasks = [
        partial(build_lake, "with", VALID_CLAIMS + ERRONEOUS_CLAIMS),
        partial(build_lake, "without", VALID_CLAIMS),
    ]
    return run_concurrently(spark, tasks)


def assert_same_claims(actual_lake, expected_lake):
    def read_tables(lake):
        tables = (
            lake.bronze_fills,
            lake.silver_fills,
            lake.fact_fills,
            get_star_table(lake, "dim_date"),
        )
        return [table.read().drop("modified_at", "source_file") for table in tables]

    for actual_df, expected_df in zip(
        read_tables(actual_lake), read_tables(expected_lake)
    ):
        assert_same_rows(actual_df, expected_df)


def test_withdrawal_matches_rebuild_without_drop(spark, tmp_path, drugs, prescribers):
    lake, expected_lake = build_actual_and_expected_lakes(
        spark, tmp_path, mergeable=True
    )
    unaffected_files = {
        file
        for file in list_parquet_files(lake.root)
        if "month_key=202406" in file.parts
    }
    assert (
        collect_sorted_tuples(withdraw_drop(lake, "mistake", drugs, prescribers))
        == EXPECTED_REPORT
    )
    assert_same_claims(lake, expected_lake)
    files = list_parquet_files(lake.root)
    assert len(unaffected_files) == 2 and unaffected_files <= files

    assert withdraw_drop(lake, "mistake", drugs, prescribers).isEmpty()
    assert list_parquet_files(lake.root) == files


def test_cli_resumes_interrupted_withdrawal(spark, tmp_path, drugs, prescribers):
    lake, expected_lake = build_actual_and_expected_lakes(
        spark, tmp_path, mergeable=False
    )
    with stopping_at(withdrawal, "correct_fact"):
        withdraw_drop(lake, "mistake", drugs, prescribers)
    report_path = str(tmp_path / "report")
    assert (
        main(["withdraw-drop", "mistake", "--lake", lake.root, "--output", report_path])
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(report_path)) == EXPECTED_REPORT
    assert_same_claims(lake, expected_lake)
