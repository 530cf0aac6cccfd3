from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from claimsflow.audits.reconcile import reconcile_layers
from claimsflow.jobs import gold
from claimsflow.jobs.silver_fills import rebuild_silver
from claimsflow.plans.measures import aggregate_measures, slice_measures
from claimsflow.plans.star import build_dim_date, build_fact
from claimsflow.session import create_small_df
from tests.builders import (
    claim,
    make_fact_df,
    list_parquet_files,
    make_raw_fills_df,
    make_df,
)
from tests.comparison import assert_same_rows, collect_sorted_tuples

CLAIMS = [
    claim("idle", fill_date="2024-01-01"),
    claim("moves", fill_date="2024-02-01"),
    claim("falls"),
    claim("undated", fill_date=None),
    claim("orphan", prescriber_id="DR9"),
]


@pytest.fixture
def built(spark, lake, drugs, prescribers):
    bronze = lake.bronze_fills
    bronze.append(
        create_small_df(
            spark, [row | {"load_id": "test"} for row in CLAIMS], bronze.schema
        )
    )
    rebuild_silver(lake, bronze.read(), drugs, prescribers)
    gold.publish_fact(lake, build_fact(gold.read_clean_fills(lake), drugs))
    return lake


def failed_checks(lake, prescribers, **options):
    report = reconcile_layers(lake, prescribers, **options)
    return [
        name
        for (name,) in collect_sorted_tuples(
            report.where("NOT passed").select("check_name")
        )
    ]


def test_refresh_rewrites_only_changed_month_partitions(
    spark, built, drugs, prescribers
):
    unchanged_files = list_parquet_files(f"{built.fact_fills.path}/month_key=202401")
    later_ingestion = {"_ingested_at": "2025-04-01T00:00:00"}
    incoming_claims = [
        claim("moves", **later_ingestion),
        claim("falls", prescriber_id=None, **later_ingestion),
        claim("new"),
    ]
    rebuild_silver(
        built, make_raw_fills_df(spark, *CLAIMS, *incoming_claims), drugs, prescribers
    )

    changes = gold.refresh_fact(built, drugs).select("fill_id", "change_type")
    assert collect_sorted_tuples(changes) == [
        ("falls", "delete"),
        ("moves", "update"),
        ("new", "insert"),
    ]
    expected_df = build_fact(gold.read_clean_fills(built), drugs)
    assert_same_rows(built.fact_fills.read().drop("month_key"), expected_df)
    assert (
        list_parquet_files(f"{built.fact_fills.path}/month_key=202401")
        == unchanged_files
    )
    assert gold.refresh_fact(built, drugs).isEmpty()


def test_consistent_layers_reconcile_unless_undated_limit_is_exceeded(
    built, prescribers
):
    assert failed_checks(built, prescribers) == []
    assert failed_checks(built, prescribers, max_undated=0) == ["null_date_keys"]


def test_each_inconsistency_fails_corresponding_check(spark, built, prescribers):
    fact = built.fact_fills
    prescribers_with_dr9 = prescribers.select("prescriber_id").union(
        make_df(spark, "id string", [("DR9",)])
    )
    assert failed_checks(built, prescribers_with_dr9) == ["quarantine_orphans"]

    string_amount_df = fact.read().withColumn(
        "plan_paid_amount", col("plan_paid_amount").cast("string")
    )
    fact.overwrite(string_amount_df.drop("copay_amount"), replace_schema=True)
    failures = reconcile_layers(built, prescribers).where("NOT passed")
    assert collect_sorted_tuples(failures) == [("money_types", 5, 3, False)]

    fact.overwrite(fact.read_as_stored().where("fill_id != 'idle'"))
    built.bronze_fills.overwrite(built.bronze_fills.read().where("fill_id != 'idle'"))
    expected = ["gold_rows", "layer_counts", "money_types", "paid_total"]
    assert failed_checks(built, prescribers) == expected


def test_dim_date_deduplicates_timestamps_on_same_day(spark):
    fills = [
        {"day": "2025-03-09"},
        {"day": "2025-03-09T23:59"},
        {"fill_date_parsed": None},
    ]
    fact = make_fact_df(spark, fills)
    assert collect_sorted_tuples(build_dim_date(fact).drop("date")) == [
        (20250309, 2025, 3, 1)
    ]


def test_measures_are_zero_or_null_for_empty_input(spark):
    assert collect_sorted_tuples(aggregate_measures(make_fact_df(spark, []))) == [
        (0, None, 0, None)
    ]


def test_slice_supports_custom_measures_attributes_and_filters(spark):
    fact = make_fact_df(
        spark,
        [
            {"pharmacy_id": "PH1"},
            {"pharmacy_id": "PH1", "plan_paid_amount": Decimal(30)},
            {"pharmacy_id": "PH1", "day": "2025-01-01"},
            {"pharmacy_id": "PH2"},
            {"pharmacy_id": "PH3"},
            {"pharmacy_id": "unknown"},
        ],
    )
    schema = "pharmacy_id string, state string, city string"
    pharmacies = make_df(
        spark, schema, [("PH1", "OH", "Kent"), ("PH2", "PA"), ("PH3", "NY")]
    )
    result_df = slice_measures(
        fact,
        {"pharmacy": pharmacies},
        by={"city": "pharmacy.city", "kind": "drug_class"},
        where={"pharmacy.state": ["OH", "PA"], "date.month": lambda month: month > 1},
        measures={"largest": "max(plan_paid_amount)", "fills": "count(*)"},
    )
    assert collect_sorted_tuples(result_df) == [
        ("Kent", "Statin", 30, 2),
        (None, "Statin", 10, 1),
    ]
