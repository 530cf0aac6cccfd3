from collections import defaultdict
from random import Random

import pytest

from claimsflow.operators import sequence
from claimsflow.operators.dedupe import dedupe_dimension, latest_per_key
from claimsflow.operators.diff import diff_rows
from claimsflow.operators.graph import connected_components
from claimsflow.operators.joins import anti_join, lookup, semi_join
from claimsflow.operators.json_objects import with_json_object
from claimsflow.schemas import text_schema
from claimsflow.session import setting
from tests.brute_force import components
from tests.builders import make_df
from tests.comparison import collect_sorted_tuples


def test_dedupe_dimension_keeps_one_intact_row_per_key_regardless_of_order(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "B", 9),
        ("k", "B", None),
        (None, "x", 1),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        deduped_df = dedupe_dimension(
            make_df(spark, "key string, name string, n int", input_rows), "key"
        )
        assert collect_sorted_tuples(deduped_df) == [("k", "B", 9), (None, "x", 1)]


def test_latest_per_key_keeps_latest_row_and_ranks_null_timestamps_last(spark):
    rows = [(1, None, 0), (1, 5, 2), (1, 5, 1), (1, 4, 0)]
    df = make_df(spark, "key int, time int, n int", rows)
    assert collect_sorted_tuples(latest_per_key(df, ["key"], "time", ["n"])) == [
        (1, 5, 1)
    ]


def test_null_join_keys_match_only_when_match_nulls_is_set(spark):
    df = make_df(spark, "key string", [("a",), ("b",), ("",), (None,)])
    lookup_df = make_df(spark, "key string, n int", [("a", 1), (None, 2)])
    keys_df = lookup_df.select("key")
    assert collect_sorted_tuples(lookup(df, lookup_df, "key", must_match=True)) == [
        ("a", 1)
    ]
    null_safe_df = lookup(df, lookup_df, "key", must_match=True, match_nulls=True)
    assert collect_sorted_tuples(null_safe_df) == [("a", 1), (None, 2)]
    assert collect_sorted_tuples(semi_join(df, keys_df)) == [("a",)]
    assert collect_sorted_tuples(anti_join(df, keys_df)) == [("",), ("b",), (None,)]
    assert collect_sorted_tuples(anti_join(df, keys_df, match_nulls=True)) == [
        ("",),
        ("b",),
    ]


def test_diff_uses_null_safe_comparison(spark):
    old_df = make_df(spark, "key int, n int", [(1, None), (2, None), (3, 3)])
    new_df = make_df(spark, "key int, n int", [(1, None), (2, 2), (4, None)])
    changes_df = diff_rows(old_df, new_df, "key").select("key", "change_type")
    assert collect_sorted_tuples(changes_df) == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]


def test_only_a_single_json_object_is_accepted(spark):
    valid = ['{"a": "1"}', ' {"b": [1, null], "a": "1"}\r\n', '{"a": 1}']
    # Synthetic payloads that are intentionally invalid.
    invalid = [
        '{"a": "1"} x',
        '{"a": "1"},{}',
        '{"a": "1"}]',
        '{"a": "1"},null]',
        "{'a': '1'}",
    ]
    invalid += [
        '[{"a": "1"}]',
        '{"a": NaN}',
        '{"a": "1",}',
        '{"a": "1"',
        '"{}"',
        "null",
        "",
        None,
    ]
    invalid += ['{"a": "1"},null] junk }', '{"a": "1"},{"_end": ""}] }']
    df = make_df(spark, "body string", [(body,) for body in valid + invalid])
    parsed_df = with_json_object(df, "body", text_schema("a"), "parsed").where(
        "parsed IS NOT NULL"
    )
    assert collect_sorted_tuples(parsed_df.select("body", "parsed.a")) == sorted(
        (body, "1") for body in valid
    )


@pytest.mark.parametrize("blocks", [1, 13])
def test_ordered_scans_carry_state_across_partitions(spark, blocks):
    rng = Random(4)
    keys = ["hot"] * 8 + [None, "a", "z"]
    rows = [(rng.choice(keys), n, rng.choice([None, -3, 1, n])) for n in range(300)]
    expected, seen = [], defaultdict(list)
    for key, n, value in rows:
        non_null = [v for v in seen[key] if v is not None]
        expected.append(
            (n, sum(non_null), max(non_null, default=None), (seen[key] or [None])[-1])
        )
        seen[key].append(value)

    df = make_df(spark, "key string, n int, value int", rng.sample(rows, len(rows)))
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(blocks)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        df = sequence.with_preceding_sum(df, ["key"], ["n"], "value", "total")
        df = sequence.with_preceding_max(df, ["key"], ["n"], "value", "most")
        df = sequence.with_previous(df, ["key"], ["n"], ["value"])
    assert (
        collect_sorted_tuples(df.select("n", "total", "most", "previous.value"))
        == expected
    )


def test_connected_components_handles_chain_star_self_loop_and_random_edges(spark):
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    result_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in components(edges).items() if pair[0] != pair[1]
    )
