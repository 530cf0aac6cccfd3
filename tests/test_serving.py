import re
from datetime import date

import pytest

from claimsflow.cli import main
from claimsflow.jobs import gold
from claimsflow.jobs.bootstrap import build_lakehouse, build_silver
from claimsflow.jobs.silver_fills import rebuild_silver, release_quarantine
from claimsflow.lakehouse import Lakehouse, Namespaces
from claimsflow.serving import (
    SliceRequest,
    run_slice_requests,
    register_tables,
    slice_gold,
)
from claimsflow.session import setting
from claimsflow.sources.folder import SourceFolder
from tests.builders import (
    DRUG_ROWS,
    PRESCRIBER_ROWS,
    claim,
    make_raw_fills_df,
    make_df,
    write_sources,
)
from tests.comparison import collect_sorted_tuples
from tests.workload import workload

DAYS = ["2024-12-31T23:59:59", "2025-01-01", "2025-01-31", "2025-02-28", None]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("served")
    source_dir = write_sources(
        base_dir / "sources",
        fills_raw=[claim(f"F{i}", fill_date=day) for i, day in enumerate(DAYS)],
        drugs=DRUG_ROWS,
        prescribers=PRESCRIBER_ROWS,
        health_plans=[{"plan_id": "PLAN1", "payer": "Acme"}],
    )
    lakehouse = Lakehouse(spark, str(base_dir / "lake"))
    build_lakehouse(lakehouse, SourceFolder(spark, source_dir))
    return lakehouse


@pytest.mark.parametrize(
    "where, fills, rows_read",
    [
        ({"date.year": 2025}, 3, 3),
        ({"date.year": [2024, 2025], "date.month": lambda month: month > 1}, 2, 2),
        ({"date.date": date(2025, 1, 31)}, 1, 2),
        ({"date.date_key": lambda key: key.isNull()}, 1, 1),
    ],
)
def test_date_filter_prunes_month_partitions(spark, lake, where, fills, rows_read):
    slice_df = slice_gold(lake, {}, where)
    with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        plan = slice_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month_key", plan)
    with workload(spark) as metrics:
        assert slice_df.collect()[0].total_fills == fills
    assert metrics.rows_read == rows_read


def test_slice_requests_return_combined_result_from_gold_tables_only(lake):
    result_df = run_slice_requests(
        lake,
        {
            "years": SliceRequest(
                {"year": "date.year"}, {"plan.payer": "Acme"}, {"fills": "count(*)"}
            ),
            "nobody": SliceRequest(where={"patient.gender": "F"}),
        },
    )
    assert all("/gold/" in file for file in result_df.inputFiles())
    assert result_df.columns[:4] == ["request", "year", "fills", "total_fills"]
    assert collect_sorted_tuples(result_df) == [
        ("nobody", None, None, 0, None, 0, None),
        *(
            ("years", *group, *[None] * 4)
            for group in [(2024, 1), (2025, 3), (None, 1)]
        ),
    ]


def test_builds_register_views_that_track_data_and_schema_changes(
    spark, tmp_path, empty_dir, prescribers
):
    lakehouse = Lakehouse(
        spark, str(tmp_path), namespaces=Namespaces("refined", "served")
    )
    build_silver(lakehouse, SourceFolder(spark, empty_dir))
    gold.build_gold(lakehouse)
    view_listings = [
        spark.sql(f"SHOW VIEWS IN {namespace}") for namespace in ("refined", "served")
    ]
    assert [
        views_df.where("NOT isTemporary").count() for views_df in view_listings
    ] == [8, 9]
    assert spark.table("refined.fact_fills").isEmpty()

    raw_df = make_raw_fills_df(
        spark, *(claim(f"F{n}", prescriber_id=f"NEW{n}") for n in (1, 2))
    )
    rebuild_silver(lakehouse, raw_df, lakehouse.drugs.read(), prescribers)
    release_quarantine(lakehouse, make_df(spark, "prescriber_id string", [("NEW1",)]))
    assert collect_sorted_tuples(
        spark.sql("SELECT fill_id FROM refined.fact_fills")
    ) == [("F1",)]
    quarantined_df = spark.sql(
        "SELECT fill_id, quarantine_reason FROM refined.fact_fills_quarantine"
    )
    assert collect_sorted_tuples(quarantined_df) == [("F2", "orphan_key")]

    dim_date = gold.get_star_table(lakehouse, "dim_date")
    string_year_df = dim_date.read().drop("year").selectExpr("*", "'2025' AS year")
    dim_date.overwrite(string_year_df, replace_schema=True)
    assert dict(spark.table("served.dim_date").dtypes)["year"] == "string"


def test_registered_tables_reflect_current_data(spark, lake):
    table_names = register_tables(lake, Namespaces("t_silver", "t_gold"))
    assert {
        "t_gold.fact_fills",
        "t_silver.fact_fills",
        "t_silver.dim_patients_scd2",
    } <= set(table_names)
    assert spark.table("t_gold.dim_date").count() == 4
    dim_date = gold.get_star_table(lake, "dim_date")
    dim_date.overwrite(dim_date.read().where("year = 2025"))
    assert spark.table("t_gold.dim_date").count() == 3
    spark.sql("DROP DATABASE t_gold CASCADE")
    assert dim_date.read().count() == 3


@pytest.mark.parametrize(
    "command, expected",
    [
        (
            ["slice", "--by", "plan.payer", "--where", "date.year=2023,2025"],
            ("Acme", 3, 30, 0, 1),
        ),
        (
            [
                "sql",
                "SELECT count(*) n FROM gold.fact_fills JOIN silver.dim_drugs USING (ndc)",
            ],
            (5,),
        ),
    ],
)
def test_cli_commands_query_stored_tables(spark, lake, tmp_path, command, expected):
    assert (
        main([*command, "--lake", lake.root, "--output", str(tmp_path / "answer")]) == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        expected
    ]
