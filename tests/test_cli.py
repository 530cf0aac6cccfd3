from functools import partial

import pytest

from claimsflow.catalog import QUERIES
from claimsflow.cli import main
from claimsflow.definitions import definition, find_definition_files
from claimsflow.jobs.gold import get_star_table
from claimsflow.lakehouse import Lakehouse
from claimsflow.publishing import MARTS, publish_mart
from claimsflow.session import run_concurrently
from claimsflow.streaming.event_tables import bronze_events
from tests.builders import claim, write_drop
from tests.comparison import assert_same_rows, run_sql


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "reject_rate", "--data", awkward_dir, "--output", output]) == 0
    )
    assert_same_rows(
        spark.read.parquet(output), run_sql(definition("reject_rate"), awkward_dir)
    )


def test_lakehouse_lifecycle_from_bootstrap_to_incremental_loads(
    lake, awkward_dir, tmp_path
):
    def run_cli(*args):
        return main([*args, "--lake", lake.root])

    landing = tmp_path / "landing"
    new_claim = claim("new", fill_date="2025-12-31", channel="two\r\nlines")
    write_drop(landing / "next.csv", "2026-01-01", [new_claim])
    assert run_cli("bootstrap", "--data", awkward_dir) == 0

    with pytest.raises(ValueError, match="first rebuild its silver"):
        run_cli("follow-drops", "--landing", str(landing))
    assert run_cli("rebuild-silver", "--mergeable") == 0
    assert Lakehouse.open(lake.spark, lake.root).mergeable
    assert run_cli("reconcile") == 0

    assert (
        run_cli("load-fills", "--landing", str(landing), "--line-ending", "crlf") == 0
    )
    assert (
        lake.bronze_fills.read().where("fill_id = 'new'").first().channel
        == new_claim["channel"]
    )
    assert run_cli("reconcile") == 1
    assert run_cli("refresh-fact") == 0
    assert run_cli("reconcile") == 0
    assert (
        get_star_table(lake, "dim_date").read().where("date_key = 20251231").count()
        == 1
    )

    assert run_cli("follow-events", "bronze", "--data", awkward_dir) == 0
    assert not bronze_events(lake).read().isEmpty()


def test_marts_from_stored_gold_match_marts_from_raw_data(
    spark, lake, awkward_dir, tmp_path
):
    main(["bootstrap", "--lake", lake.root, "--data", awkward_dir])
    factors_path = str(tmp_path / "factors")
    lake.drugs.read().selectExpr("ndc", "1.5 AS factor").write.parquet(factors_path)
    assert (
        main(
            [
                "publish",
                "opioid_daily_dose",
                "--lake",
                lake.root,
                "--factors",
                factors_path,
            ]
        )
        == 0
    )
    remaining_marts = MARTS.keys() - {"opioid_daily_dose"}
    run_concurrently(
        spark, [partial(publish_mart, lake, name) for name in remaining_marts]
    )
    for name in MARTS:
        table = lake.table("gold", name)
        if name in find_definition_files():
            assert_same_rows(table.read(), run_sql(definition(name), awkward_dir))
        else:
            assert not table.read().isEmpty()
