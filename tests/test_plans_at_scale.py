"""Tests for the physical plan properties required to handle large and skewed data."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from claimsflow.catalog import QUERIES
from claimsflow.marts.opioids import prescriber_opioid_peers
from claimsflow.operators.dedupe import dedupe_dimension
from claimsflow.operators.joins import broadcast_if_small, lookup, semi_join
from claimsflow.plans import events
from claimsflow.plans.fills import dedupe_fills
from claimsflow.plans.layers import Layers
from claimsflow.plans.measures import slice_measures
from claimsflow.session import scratch_folder, setting, shared_folder
from tests.workload import workload


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def layers(spark, sample_dir):
    return Layers(spark, sample_dir)


@pytest.fixture
def as_if_huge(spark):
    """Override Spark thresholds so small test data is planned like cluster-scale data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(spark, name, value))
        yield


def test_claims_are_partially_deduplicated_before_single_shuffle(layers):
    plan = get_physical_plan(dedupe_fills(layers.source.read("fills_raw")))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


def test_skew_join_applies_alongside_other_operators_on_join_key(spark, as_if_huge):
    skewed_key_expr = "IF(id % 3 = 0, 0, id) AS key"
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        skewed_key_expr, "sha2(string(id), 256) AS payload"
    )
    dim_df = dedupe_dimension(
        spark.range(100).selectExpr("id % 50 AS key", "id AS a"), "key"
    )
    joined_df = lookup(
        lookup(fact_df, dim_df, "key"), fact_df.groupBy("key").count(), "key"
    )
    grouped_df = joined_df.groupBy("key").agg(
        {"payload": "max", "a": "max", "count": "max"}
    )
    grouped_df.collect()
    assert get_physical_plan(grouped_df).count("SortMergeJoin(skew=true)") == 2


def test_star_schema_tables_are_not_broadcast_without_size_check(layers, as_if_huge):
    group_by = {
        "a": "patient.state",
        "b": "prescriber.state",
        "c": "plan.payer",
        "d": "drug.form",
    }
    assert "Broadcast" not in get_physical_plan(
        slice_measures(layers.fact, layers.dimensions, group_by)
    )


def test_lookup_never_broadcasts_left_side_despite_small_size_estimate(spark):
    joined_df = lookup(spark.range(10), spark.range(10**9), "id", must_match=True)
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_label_pages_are_not_broadcast(layers):
    assert "BuildLeft" not in get_physical_plan(layers.labels)


def test_keys_are_broadcast_only_below_size_threshold(spark):
    df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(semi_join(df, broadcast_if_small(df, 1000)))
    assert "Broadcast" not in get_physical_plan(
        semi_join(df, broadcast_if_small(df, 10**9))
    )


def test_slice_prunes_unused_dimensions_and_columns(layers):
    plan = get_physical_plan(
        slice_measures(layers.fact, layers.dimensions, {"where": "pharmacy.state"})
    )
    assert "ReadSchema: struct<pharmacy_id:string,state:string>" in plan
    assert "snapshot_at" not in plan


@pytest.mark.parametrize("name", ["reject_rate", "plan_cost_trend", "build_dim_date"])
def test_queries_without_drug_columns_do_not_require_drugs_table(
    spark, tmp_path, sample_dir, name
):
    for table in ("fills_raw", "prescribers", "health_plans"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    assert not QUERIES[name](spark, str(tmp_path)).isEmpty()


def test_fact_scans_drugs_table_once(layers):
    assert get_physical_plan(layers.fact).count("ReadSchema: struct<ndc:") == 1


def test_star_join_prunes_unused_pii_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["star_join"](spark, sample_dir))
    assert not re.search("first_name|date_of_birth|pharmacy_name", plan)


def test_large_specialty_with_few_opioid_prescribers_does_not_cause_task_skew(spark):
    prescribers_df = spark.range(8_000).selectExpr(
        "string(id) AS prescriber_id", "'GP' AS specialty"
    )
    fact_df = prescribers_df.selectExpr(
        "prescriber_id", "endswith(prescriber_id, '00') AS is_opioid"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        workload(spark) as metrics,
    ):
        prescriber_opioid_peers(fact_df, prescribers_df).collect()
    assert metrics.most_shuffled < 8_000 / 4


def test_event_body_is_parsed_once(layers):
    decisions_df = events.filter_decisions(
        events.parse_events(layers.source.read("pos_messages"))
    )
    assert get_physical_plan(decisions_df).count("from_json") == 1


def test_scratch_folder_uses_configured_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=None
    )
    assert scratch_folder(stub_session, "trial").startswith("hdfs://shared/trial-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
