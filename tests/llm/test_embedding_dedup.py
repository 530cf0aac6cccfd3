from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimsflow.llm import queries
from claimsflow.llm.embedding_dedup import group_similar_vectors
from claimsflow.session import create_small_df
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    components,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "label": (vec_id or 0) % 2}
        for vec_id, vector in rows
    ]
    return create_small_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    )


def brute_force(ids, vectors, threshold=0.95):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = [
        min(ids[n] for n in component)
        for component in components(len(ids), np.argwhere(adjacency))
    ]
    keep_mask = np.equal(ids, component_ids).tolist()
    return Counter(zip(ids, adjacency.sum(axis=1).tolist(), component_ids, keep_mask))


@pytest.mark.parametrize("dimensions, tile_size", [(3, 4096), (64, 50), (1100, 120)])
def test_near_threshold_pairs_match_brute_force(spark, dimensions, tile_size):
    rng = np.random.default_rng(dimensions)
    vectors = []
    for cosine in 0.95 + rng.choice([-1e-9, 1e-9], 120):
        # Cubing makes one component dominate, which coarsens int8 quantization for the others.
        base, orthogonal = np.linalg.qr(rng.standard_normal((dimensions, 2)) ** 3)[0].T
        vectors += [base, 40 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    cluster = vectors[0] + rng.standard_normal((80, dimensions)) * 0.2 / np.sqrt(
        dimensions
    )
    vectors = np.array([*vectors, *cluster, *vectors[:9]])
    ids = rng.permutation(len(vectors)).tolist()
    result_df = group_similar_vectors(
        table(spark, zip(ids, vectors.tolist())), tile_size=tile_size
    )
    assert row_multiset(collect_dicts(result_df), *COLUMNS) == brute_force(ids, vectors)


def test_multi_block_float32_tiles_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((9000, 8)).astype(np.float32).astype(np.float64)
    df = table(spark, enumerate(vectors.tolist()))
    result_df = group_similar_vectors(
        df.withColumn("embedding", df.embedding.cast("array<float>"))
    )
    assert row_multiset(collect_dicts(result_df), *COLUMNS) == brute_force(
        range(len(vectors)), vectors
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (1, [1.0, 0.0]),
        (1, [1.0, -0.0]),
        (2, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    result_df = group_similar_vectors(
        with_conflicting_columns(table(spark, rows), "kept", "n_links")
    )
    assert row_multiset(collect_and_check_passthrough(result_df), *COLUMNS) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 3, None)]
        + [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    )


def test_within_restricts_matches_to_same_group(spark):
    result_df = group_similar_vectors(
        table(spark, [(n, [1.0, 2.0]) for n in range(3)]), within="label"
    )
    assert row_multiset(collect_dicts(result_df), "vec_id", "component_id") == Counter(
        [(0, 0), (1, 1), (2, 0)]
    )


def test_handles_empty_input(spark):
    assert collect_dicts(group_similar_vectors(table(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    result_df = queries.embedding_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 3 + ["boolean"]
    expected = brute_force(embeddings["vec_id"], np.array(embeddings["embedding"]))
    assert row_multiset(collect_dicts(result_df), *COLUMNS) == expected
