import gzip
import shutil

import pytest

from claimsflow.jobs import fills_load, watermarks
from claimsflow.jobs.fills_load import ENTITY, land_new_files, load_fills
from claimsflow.jobs.run_log import RunRecord, logged
from claimsflow.jobs.watermarks import INITIAL_WATERMARK
from claimsflow.schemas import RAW_FILLS, text_schema
from claimsflow.sources.landing import LandingFolder
from tests.awkward_data import EDGE_CASE_TEXT
from tests.builders import claim, utc, write_csv, write_drop
from tests.comparison import collect_sorted_tuples
from tests.faults import stopping_at


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "landing zone"
    path.mkdir()
    return path


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


@pytest.mark.parametrize("layout", ["lake", "mergeable_lake"])
def test_loads_only_files_newer_than_watermark(
    request, folder, landing, lookups, layout
):
    lake = request.getfixturevalue(layout)

    def run_load():
        report = load_fills(lake, landing, *lookups)
        landed, silver = report.landed, report.silver
        counts = landed.drops_loaded, landed.rows_appended
        return *counts, silver.rows_processed, silver.rows_quarantined, report.watermark

    assert run_load() == (0, 0, 0, 0, INITIAL_WATERMARK)

    write_drop(folder / "january" / "a.csv", "2025-01-01", [claim("F1"), claim("F1")])
    write_drop(
        folder / "january" / "b.csv", "2025-01-02", [claim("F2", prescriber_id="DR9")]
    )
    assert run_load() == (1, 3, 1, 1, utc("2025-01-02"))

    write_drop(folder / "on the watermark.csv", "2025-01-02", [claim("missed")])
    write_drop(folder / "february.csv", "2025-02-01", [claim("F3")])
    write_drop(folder / "empty.csv", "2025-02-02", [])
    assert run_load() == (2, 1, 2, 1, utc("2025-02-02"))

    assert run_load() == (0, 0, 2, 1, utc("2025-02-02"))
    assert lake.bronze_fills.read().count() == 4
    assert collect_sorted_tuples(lake.run_log.read().groupBy("status").count()) == [
        ("success", 4)
    ]


@pytest.mark.parametrize(
    ("layout", "step"),
    [
        ("lake", "rebuild_silver"),
        ("mergeable_lake", "merge_into_silver"),
    ],
)
def test_retry_does_not_lose_or_duplicate_rows(
    request, folder, landing, lookups, layout, step
):
    lake = request.getfixturevalue(layout)
    write_drop(folder / "first.csv", "2025-01-01", [claim("F1")])
    load_fills(lake, landing, *lookups)

    write_drop(folder / "second.csv", "2025-02-01", [claim("F2"), claim("F2")])
    with stopping_at(fills_load, step):
        load_fills(lake, landing, *lookups)
    assert lake.bronze_fills.read().count() == 3
    assert watermarks.read_watermark(lake.watermarks, ENTITY) == utc("2025-01-01")

    write_drop(folder / "third.csv", "2025-01-15", [claim("F3")])
    report = load_fills(lake, landing, *lookups)
    assert (report.landed.rows_appended, report.watermark) == (1, utc("2025-02-01"))
    fill_counts = lake.bronze_fills.read().groupBy("fill_id").count()
    assert collect_sorted_tuples(fill_counts) == [("F1", 1), ("F2", 2), ("F3", 1)]
    assert collect_sorted_tuples(
        lake.run_log.read().select("status", "rows_processed", "error_message")
    ) == [
        ("failed", 0, "stopped by the test"),
        ("success", 1, ""),
        ("success", 3, ""),
    ]


@pytest.mark.parametrize(("ending", "declared"), [("\n", None), ("\r\n", "\r\n")])
def test_ingestion_preserves_field_values_and_drop_names(
    spark, lake, folder, ending, declared
):
    landing = LandingFolder(spark, str(folder), declared)
    texts = [*EDGE_CASE_TEXT, '"\0"', "a\rb"]
    claims = [claim(f"F{index:02}", drug_name=text) for index, text in enumerate(texts)]
    write_csv(folder / "50% [a+b] é.csv", claims, RAW_FILLS, ending)
    (folder / "notes.txt").write_text("not a claim file")
    land_new_files(lake.bronze_fills, landing, INITIAL_WATERMARK)
    bronze_df = lake.bronze_fills.read().select("fill_id", "drug_name", "drop_name")
    assert collect_sorted_tuples(bronze_df) == [
        (c["fill_id"], c["drug_name"] or None, "50% [a+b] é") for c in claims
    ]


def test_autodetected_crlf_is_normalized_to_lf_within_fields(lake, folder, landing):
    write_csv(
        folder / "windows.csv", [claim("F1", drug_name="a\r\nb")], RAW_FILLS, "\r\n"
    )
    land_new_files(lake.bronze_fills, landing, INITIAL_WATERMARK)
    assert collect_sorted_tuples(lake.bronze_fills.read().select("drug_name")) == [
        ("a\nb",)
    ]


def test_load_fails_when_header_does_not_match_schema(lake, folder, landing):
    write_csv(
        folder / "swapped.csv", [claim("F1")], text_schema(*reversed(RAW_FILLS.names))
    )
    with pytest.raises(Exception, match="swapped.csv"):
        land_new_files(lake.bronze_fills, landing, INITIAL_WATERMARK)
    assert not lake.bronze_fills.exists()


def test_watermark_is_monotonic_and_scoped_to_entity(lake):
    table = lake.watermarks
    for entity in ("claims", "it's another"):
        assert watermarks.register_entity(table, entity) == INITIAL_WATERMARK
    for file_time in (utc("2025-02-01"), utc("2025-02-01"), utc("2025-01-01"), None):
        assert watermarks.advance_watermark(table, "claims", file_time) == utc(
            "2025-02-01"
        )
    assert (
        watermarks.advance_watermark(table, "unregistered", utc("2025-02-01")) is None
    )
    assert watermarks.read_watermark(table, "it's another") == INITIAL_WATERMARK
    assert table.read().count() == 3


def test_latest_file_time_includes_empty_drops(folder, landing):
    assert watermarks.latest_file_time(landing) is None
    write_drop(folder / "full.csv", "2025-01-01", [claim("F1")])
    write_drop(folder / "empty.csv", "2025-03-01", [])
    assert watermarks.latest_file_time(landing) == utc("2025-03-01")


def test_run_log_preserves_special_characters(lake):
    text = 'it\'s "broken";\n-- twice'
    with pytest.raises(ValueError, match="broken"), logged(
        lake.run_log, RunRecord(text, text)
    ) as run:
        run.rows_processed = 5
        raise ValueError(text)
    log_df = lake.run_log.read().drop("run_id", "run_timestamp")
    assert collect_sorted_tuples(log_df) == [(text, text, "failed", 0, text)]


def test_gzipped_drops_are_ingested_exactly_once_across_restart(
    spark, lake, tmp_path, folder, landing, lookups
):
    claims = [
        claim(f"F{index:02}", drug_name=text)
        for index, text in enumerate(EDGE_CASE_TEXT)
    ]
    csv_path = tmp_path / "plain.csv"
    gzip_path = folder / "packed.csv.gz"
    write_csv(csv_path, claims, RAW_FILLS, "\n")
    gzip_path.write_bytes(gzip.compress(csv_path.read_bytes()))
    shutil.copy(csv_path, folder)
    assert collect_sorted_tuples(landing.listing().select("drop_name")) == [("plain",)]

    gzip_landing = LandingFolder(spark, str(folder), accept_gzip=True)
    with stopping_at(fills_load, "rebuild_silver"):
        load_fills(lake, gzip_landing, *lookups)
    report = load_fills(lake, gzip_landing, *lookups)
    assert (report.landed.rows_appended, report.silver.rows_processed) == (
        0,
        len(claims),
    )
    for name in ("plain", "packed"):
        bronze_df = (
            lake.bronze_fills.read().where(f"drop_name = '{name}'").orderBy("fill_id")
        )
        assert [row.drug_name for row in bronze_df.collect()] == [
            text or None for text in EDGE_CASE_TEXT
        ]
