"""Group vectors by cosine similarity, screening in int8 and verifying in double precision.

Distinct vectors are normalised, quantised to int8 and partitioned into tiles. If ``u`` and ``v``
have quantisation errors ``e`` and ``f``, the error in their dot product is at most
``e + f + e * f``. Tasks multiply pairs of int8 tiles, and only the vectors whose upper bound
reaches the threshold are fetched at full precision.

To guarantee that no link is missed, every pair of tiles is multiplied. The cost is quadratic in the
number of distinct vectors, although it is spread evenly over any number of tasks. Beyond a few tens
of millions of vectors, cluster them first and pass the cluster column as ``within``. Each tile is
shuffled once per pair it belongs to, so the tile count is only as high as needed to keep the tasks
busy and fit in memory.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import iter_values, to_list_array, find_run_starts
from claimsflow.llm.corpus import AliasedFrame, materialize
from claimsflow.llm.links import union_sets, with_component_min
from claimsflow.operators.joins import broadcast_if_small, key_bytes_sql, lookup
from claimsflow.session import checkpoint_with_metrics, shuffle_partitions

_IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"
_TILE_PAIR_KEY = ("space", "one", "other")
_TILE_FIELDS = (
    "nodes array<long>, codes binary, scales array<double>, errors array<double>"
)
_LIST_COLUMNS = ("nodes", "scales", "errors")
_CODE_FIELDS = "space long, node long, code binary, scale double, error double"
# A 128-bit digest replaces the vector as the key for joining results back to the input rows.
_DIGEST_EXPRS = {
    "digest": "xxhash64(space, vector)",
    "second_digest": "xxhash64(vector, space)",
}
_ROWS_PER_PRODUCT = 256
_COLUMNS_PER_PRODUCT = 4096
_TILE_BYTES = 8 << 20
# Well above the worst-case accumulated floating-point error during screening.
_COSINE_TOLERANCE = 1e-5


class _QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``codes * scales``, with their L2 quantisation ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def group_similar_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    within: str | None = None,
    tile_size: int = 1 << 17,
) -> DataFrame:
    """Link all pairs of rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own id). If
    ``within`` is set, only rows with the same value in that column are compared. Tiles are limited
    to roughly ``tile_size`` vectors and 8 MB, which affects performance but not results.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows are counted separately and link to each
    other. A component's id is null only if all of its ids are null. Other columns pass through
    unless their names collide with an output column. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or tile_size < 1:
        raise ValueError("The threshold must be a cosine, and a tile can't be empty.")
    frame = AliasedFrame(df, "vec_id", "embedding")
    blocking_cols = [frame.rows.columns[df.columns.index(within)]] if within else []
    # Upcast float32 inside the tasks, which is lossless and halves the shuffle size.
    is_float32 = dict(frame.rows.dtypes)["embedding"] == "array<float>"
    vector_col = col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    vectors_df = frame.rows.withColumn("vector", vector_col)
    vectors_df = vectors_df.withColumn(
        "space", xxhash64(size("vector"), *blocking_cols)
    )
    distinct_df = materialize(
        vectors_df.where(_IS_VALID_VECTOR)
        .groupBy("space", "vector")
        .agg(*aliased_exprs(copies="count(*)", first="min(vec_id)"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates_df = (
        _build_tile_pairs(distinct_df, tile_size)
        .groupBy(*_TILE_PAIR_KEY)
        .applyInArrow(
            lambda pair: _screen_tile_pair(pair, threshold),
            "space long, one long, other long, tile long, node long",
        )
    )
    links_df = materialize(
        lookup(candidates_df, distinct_df.select("node", "vector", "copies"), "node")
        .groupBy(*_TILE_PAIR_KEY)
        .applyInArrow(
            lambda pair: _verify_candidates(pair, threshold),
            "node long, linked long, links long",
        )
    )
    components_df = with_component_min(
        distinct_df.select("node", "first"), links_df, "first"
    )
    results_df = lookup(
        components_df,
        links_df.groupBy("node").agg(*aliased_exprs(links="sum(links)")),
        "node",
    )
    digest_cols = aliased_exprs(**_DIGEST_EXPRS)
    results_df = lookup(
        distinct_df.select("node", "copies", *digest_cols),
        results_df.drop("first"),
        "node",
    )
    return frame.restore(
        lookup(vectors_df.select("*", *digest_cols), results_df, *_DIGEST_EXPRS),
        n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
        component_id="coalesce(smallest, vec_id)",
        kept="vec_id <=> coalesce(smallest, vec_id)",
    )


def _build_tile_pairs(distinct_df: DataFrame, tile_size: int) -> DataFrame:
    """Build the int8 tiles and replicate each one for every tile pair it belongs to."""
    tiles_for_parallelism = isqrt(2 * shuffle_partitions(distinct_df.sparkSession))
    num_tiles_sql = f"""greatest(
        least(ceil(count(*) / {_COLUMNS_PER_PRODUCT}), {tiles_for_parallelism}),
        ceil(count(*) / {tile_size}),
        ceil(sum(size(vector)) / {_TILE_BYTES}))"""
    tile_counts_df, metrics = checkpoint_with_metrics(
        distinct_df.groupBy("space").agg(*aliased_exprs(tiles=num_tiles_sql)),
        size=key_bytes_sql("space"),
    )
    codes_df = distinct_df.select("space", "node", "vector").mapInArrow(
        _quantise_batches, _CODE_FIELDS
    )
    return (
        lookup(codes_df, broadcast_if_small(tile_counts_df, metrics["size"]), "space")
        .withColumn("tile", expr("pmod(xxhash64(node), tiles)"))
        .groupBy("space", "tile")
        .applyInArrow(_pack_tile, f"space long, tile long, tiles long, {_TILE_FIELDS}")
        .withColumn("partner", expr("explode(sequence(0, tiles - 1))"))
        .withColumns(
            {"one": least("tile", "partner"), "other": greatest("tile", "partner")}
        )
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique():
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            codes, scales, errors = _quantise(
                _to_scaled_matrix(same_dim_batch["vector"])
            )
            yield (
                same_dim_batch.drop_columns("vector")
                .append_column(
                    "code", pa.array([code.tobytes() for code in codes], pa.binary())
                )
                .append_column("scale", pa.array(scales))
                .append_column("error", pa.array(errors))
            )


def _pack_tile(members: pa.Table) -> pa.Table:
    return pa.table(
        {
            **{name: members[name][:1] for name in ("space", "tile", "tiles")},
            "nodes": to_list_array([members["node"].to_numpy()], np.int64),
            "codes": [b"".join(iter_values(members["code"]))],
            "scales": to_list_array([members["scale"].to_numpy()], np.float64),
            "errors": to_list_array([members["error"].to_numpy()], np.float64),
        }
    )


def _to_scaled_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert to a matrix, scaling rows losslessly by powers of two so squares cannot overflow."""
    vectors = np.asarray(list_array.flatten(), np.float64).reshape(len(list_array), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise(vectors: np.ndarray) -> _QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return _QuantisedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def _find_candidate_pairs(
    left: _QuantisedVectors, right: _QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of pairs that may reach ``threshold``, block by block.

    When a tile is compared with itself, each row is paired only with later rows.
    """
    # Floats represent these integer sums exactly, and NumPy multiplies them much faster than ints.
    dtype = np.float32 if 127**2 * left.codes.shape[1] < 2**24 else np.float64
    for column_start in range(0, len(right.codes), _COLUMNS_PER_PRODUCT):
        columns = slice(column_start, column_start + _COLUMNS_PER_PRODUCT)
        codes = right.codes[columns].T.astype(dtype)
        scales = right.scales[columns].astype(dtype)
        errors = right.errors[columns]
        row_limit = (
            min(len(left.codes), columns.stop) if left is right else len(left.codes)
        )
        for row_start in range(0, row_limit, _ROWS_PER_PRODUCT):
            rows = np.arange(row_start, min(row_start + _ROWS_PER_PRODUCT, row_limit))
            products = left.codes[rows].astype(dtype) @ codes
            products *= scales
            row_max = products.max(axis=1) * left.scales[rows]
            has_candidate = _may_reach_threshold(
                threshold, row_max, left.errors[rows], errors.max()
            )
            rows = rows[has_candidate]
            products = products[has_candidate] * left.scales[rows, None]
            is_candidate = _may_reach_threshold(
                threshold, products, left.errors[rows, None], errors
            )
            row_offsets, column_offsets = np.divmod(
                np.flatnonzero(is_candidate), len(errors)
            )
            left_rows = rows[row_offsets]
            right_rows = column_offsets + column_start
            pair_mask = (left_rows < right_rows) | (left is not right)
            if pair_mask.any():
                yield left_rows[pair_mask], right_rows[pair_mask]


def _may_reach_threshold(
    threshold: float,
    products: np.ndarray,
    left_errors: np.ndarray,
    right_errors: np.ndarray,
) -> np.ndarray:
    return (
        products + (1 + left_errors) * (1 + right_errors)
        >= 1 + threshold - _COSINE_TOLERANCE
    )


def _screen_tile_pair(pair: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes that may have a link within one int8 tile or between two tiles."""
    nodes, tiles = [], []
    for row in range(len(pair)):
        ids, scales, errors = (
            pair[name][row].values.to_numpy() for name in _LIST_COLUMNS
        )
        codes = np.frombuffer(pair["codes"][row].as_py(), np.int8).reshape(len(ids), -1)
        nodes.append(ids)
        tiles.append(_QuantisedVectors(codes, scales, errors))
    candidate_masks = [np.zeros(len(ids), bool) for ids in nodes]
    for left_rows, right_rows in _find_candidate_pairs(tiles[0], tiles[-1], threshold):
        candidate_masks[0][left_rows] = candidate_masks[-1][right_rows] = True
    tile_idx = np.repeat(np.arange(len(pair)), [mask.sum() for mask in candidate_masks])
    candidates = np.concatenate(nodes)[np.concatenate(candidate_masks)]
    return (
        pair.select([*_TILE_PAIR_KEY, "tile"])
        .take(tile_idx)
        .append_column("node", pa.array(candidates))
    )


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile pair's candidates in float64. Return each linked node's root and link count."""
    candidates = candidates.sort_by("node")
    nodes, copy_counts, tile_ids = (
        candidates[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = _to_scaled_matrix(candidates["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    tile_rows = [np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)]
    tiles = [_quantise(vectors[rows]) for rows in tile_rows]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_rows, right_rows in _find_candidate_pairs(tiles[0], tiles[-1], threshold):
        src = tile_rows[0][left_rows]
        dst = tile_rows[-1][right_rows]
        starts = find_run_starts(left_rows)
        adjacency = zip(src[starts], np.split(dst, starts[1:]))
        products = np.concatenate(
            [vectors[neighbours] @ vectors[i] for i, neighbours in adjacency]
        )
        is_match = products / (norms[src] * norms[dst]) >= threshold
        src, dst = src[is_match], dst[is_match]
        np.add.at(link_counts, src, copy_counts[dst])
        np.add.at(link_counts, dst, copy_counts[src])
        roots = union_sets(roots, src, dst)
    return pa.table(
        {"node": nodes, "linked": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
