"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints are ordered by popcount and split into tiles. Each task compares all pairs
across two tiles using XOR and a bit count. Tiles whose popcounts differ by more than the radius
cannot contain a match and are never paired.

To scale linearly with the corpus, tiles are built within buckets (the ``shelf`` column) of a few
thousand fingerprints. Fingerprints within the radius agree on at least one combination of bit
blocks (Manku, Jain and Das Sarma, 2007), so bucketing once per combination misses no matches.
"""

from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    expr,
    lit,
    posexplode,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import iter_values, each_array
from claimsflow.llm.corpus import DOC_KEY, Corpus, materialize, to_utf8_bytes
from claimsflow.llm.links import union_sets, with_component_min
from claimsflow.operators.joins import lookup, salted_lookup

_SEED = 42
_TILES_PER_BUCKET = 8


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit of the fingerprint (a signed
    long) is set if it is set in the XXH64 of more than half of the text's shingles. Fingerprints
    that differ in at most ``radius`` bits share an edge, and ``component_id`` is the smallest id in
    the connected component. ``tile_size`` affects performance only.

    A text shorter than a shingle is treated as one shingle. Null and blank texts have fingerprint
    0, which is matched like any other. Rows are matched on text alone, even if they share an id.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    documents = _compute_fingerprints(Corpus(docs), shingle_words)
    components = _find_components(documents, radius, tile_size).select(
        "node", "smallest"
    )
    return salted_lookup(
        documents, components, "node", spread_by="doc_rank"
    ).selectExpr("doc_id", "node AS fingerprint", "smallest.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` group.

    Ties are broken by the smaller text hash, then by the other columns, so an exact duplicate is
    kept once. Null and blank texts form one group. The output has the same columns as ``docs``.
    """
    corpus = Corpus(docs)
    components = _find_components(
        _compute_fingerprints(corpus, shingle_words), radius, tile_size
    )
    canonical_keys = components.where("first <=> smallest").select(
        *(f"first.{name}" for name in DOC_KEY)
    )
    tiebreaker = to_json(struct(*corpus.rows.drop("text").columns))
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    # Both sides have one row per key here, so the join can reuse the window's shuffle of the texts.
    deduplicated = corpus.rows.withColumn("copy", row_number).where("copy = 1")
    return corpus.restore(deduplicated.join(materialize(canonical_keys), list(DOC_KEY)))


def _compute_fingerprints(corpus: Corpus, shingle_words: int) -> DataFrame:
    """Return each row's id and ``DOC_KEY``, with its fingerprint as ``node``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    return materialize(
        corpus.rows.select(
            *DOC_KEY, "doc_id", fingerprint(to_utf8_bytes()).alias("node")
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _find_components(documents: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return each fingerprint's ``first`` document and the ``smallest`` one in its component."""
    if not 0 <= radius < 32 or tile_size < 1:
        raise ValueError(
            "The radius must be from 0 to 31 bits, and a tile can't be empty."
        )
    nodes = materialize(
        documents.groupBy("node").agg(F.min(struct(*DOC_KEY, "doc_id")).alias("first"))
    )
    tiles = materialize(_build_tiles(nodes, radius, tile_size))
    edges = (
        lookup(
            _build_tile_pairs(tiles, radius),
            tiles.select("shelf", "tile", "nodes"),
            "shelf",
            "tile",
        )
        .groupBy("shelf", "one", "other")
        .applyInArrow(
            lambda pair: _compare_tile_pair(pair, radius), "node long, linked long"
        )
    )
    return with_component_min(nodes, edges, "first")


def _build_block_masks(radius: int, num_buckets: int) -> list[int]:
    """Build masks wide enough to fill the buckets; matching fingerprints agree on at least one."""
    num_blocks = next(
        n for n in count(max(radius, 1)) if 2 ** (64 // n * (n - radius)) >= num_buckets
    )
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    combined_masks = [
        sum(subset) for subset in combinations(masks, num_blocks - radius)
    ]
    return np.array(combined_masks, np.uint64).view(np.int64).tolist()


def _build_tiles(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Split each bucket, in popcount order, into tiles of about ``tile_size`` fingerprints.

    A fingerprint's position is derived from its bucket's counts and a hash, so no task has to sort
    a skewed bucket.
    """
    num_buckets = max(1, -(-nodes.count() // (tile_size * _TILES_PER_BUCKET)))
    masks = array(
        *(lit(mask).cast("long") for mask in _build_block_masks(radius, num_buckets))
    )
    bucketed = nodes.select(
        "node", posexplode(masks).alias("choice", "mask")
    ).selectExpr(
        "node",
        f"choice * {num_buckets}L + pmod(xxhash64(node & mask), {num_buckets}) AS shelf",
        "bit_count(node) AS bits",
    )
    offset_expr = "sum(size) OVER (PARTITION BY shelf ORDER BY bits) - size"
    counts = bucketed.groupBy("shelf", "bits").agg(*aliased_exprs(size="count(*)"))
    return (
        lookup(
            bucketed, counts.withColumn("before", expr(offset_expr)), "shelf", "bits"
        )
        .groupBy(
            "shelf",
            *aliased_exprs(
                tile=f"(before + pmod(xxhash64(node), size)) DIV {tile_size}"
            ),
        )
        .agg(
            *aliased_exprs(
                nodes="collect_list(node)", fewest="min(bits)", most="max(bits)"
            )
        )
    )


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return candidate tile pairs, with one row for each ``tile`` in a pair."""
    left = tiles.selectExpr("shelf", "tile AS one", "most")
    right = tiles.selectExpr("shelf", "tile AS other", "fewest")
    join_condition = f"one <= other AND fewest - most <= {radius}"
    return lookup(left, right, "shelf", where=join_condition).selectExpr(
        "shelf", "one", "other", "explode(array_distinct(array(one, other))) AS tile"
    )


def _compare_tile_pair(pair: pa.Table, radius: int) -> pa.Table:
    """Return node-to-root edges that connect all matches between two tiles, or within one."""
    tiles = list(each_array(pair["nodes"]))
    nodes = np.concatenate(tiles)
    distances = np.bitwise_count((tiles[0][:, None] ^ tiles[-1]).view(np.uint64))
    left, right = np.divmod(np.flatnonzero(distances <= radius), len(tiles[-1]))
    # Index nodes by value so that different tasks tend to choose the same roots.
    nodes, node_ids = np.unique(nodes, return_inverse=True)
    roots = union_sets(
        np.arange(len(nodes)), node_ids[left], node_ids[right - len(tiles[-1])]
    )
    return pa.table({"node": nodes, "linked": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
