"""Detect documents that contain benchmark items, even if fragmented or reordered.

Every tile in greedy string tiling starts with a *seed*: an n-gram of the minimum match length.
Documents and items are joined on seed hashes, and pairs whose seeds could cover enough of the item
are tiled. Full texts are never shuffled for this: a bounded-size Bloom filter reduces each document
to the words that may be part of a seed. A more saturated filter gives more false positives, but
never changes the result.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
)

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import split_batches, iter_values, each_array, to_list_array
from claimsflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    Corpus,
    AliasedFrame,
    materialize,
    to_utf8_bytes,
)
from claimsflow.llm.hashing import rolling_hashes, hash_words
from claimsflow.llm.tiling import greedy_string_tiling
from claimsflow.operators.joins import lookup

# Kana and Han are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_GAP_MARKER = 0
# The Bloom filter has at most 2**22 slots (32 MB). Each probe shifts the seed to pick a slot's bit.
_MAX_SLOT_BITS = 22
_BLOOM_PROBE_SHIFTS = (16, 22, 28)
_COMMON_PHRASE_ITEM_THRESHOLD = 8
_CHUNK_BYTES = 4 << 20
_TILE_TYPE = "struct<item_start: int, doc_start: int, length: int>"


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents whose tiles cover at least ``min_coverage`` of a benchmark item's words.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits,
    compared case-insensitively. Tiles have at least ``min_match`` words and may appear in any order.

    Adds ``contaminated`` and ``n_items``, the number of distinct item texts matched. For the item
    with the highest coverage it adds ``item_id``, ``coverage`` and ``tiles`` (zero-based word
    offsets); these are null for a clean document. Ties are broken by the smallest ``item_id``.

    A text or item that is null or has fewer than ``min_match`` words matches nothing. Items with
    the same words are deduplicated, keeping the smallest id. With an empty benchmark every document
    is clean. See ``claimsflow.llm`` for duplicate rows, extra columns and empty input.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs a word, and the coverage must be above 0 and at most 1."
        )
    corpus = Corpus(docs)
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    excerpts = materialize(
        corpus.rows.select(*DOC_KEY, to_utf8_bytes())
        .mapInArrow(
            partial(_extract_excerpts, _build_seed_bloom_filter(items), min_match),
            f"{DOC_KEY_FIELDS}, seeds array<long>, excerpt array<long>, positions array<int>",
        )
        .dropDuplicates(list(DOC_KEY))
    )
    pairs = _find_candidate_pairs(excerpts, items, min_match, min_coverage)
    pairs = lookup(
        lookup(pairs, excerpts.drop("seeds"), *DOC_KEY), items.drop("seeds"), "item"
    )

    @arrow_udf(f"array<{_TILE_TYPE}>")
    def compute_tiles(
        words: pa.Array, excerpt: pa.Array, positions: pa.Array
    ) -> pa.Array:
        return _compute_tilings(words, excerpt, positions, min_match)

    coverage_expr = (
        "aggregate(tiles, 0, (total, tile) -> total + tile.length) / size(words)"
    )
    best_match_expr = (
        "min(struct(-coverage, item_id IS NULL, item_id, coverage, tiles))"
    )
    matches = (
        # Repartition by document to avoid skew when one item appears in many documents.
        pairs.repartition(*DOC_KEY)
        .withColumn(
            "tiles", compute_tiles.asNondeterministic()("words", "excerpt", "positions")
        )
        .withColumn("coverage", expr(coverage_expr))
        .where(col("coverage") >= min_coverage)
        .groupBy(*DOC_KEY)
        .agg(*aliased_exprs(n_items="count(*)", best=best_match_expr))
    )
    return corpus.restore(
        corpus.joined(materialize(matches)),
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        item_id="best.item_id",
        coverage="best.coverage",
        tiles="best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows flagged by ``find_benchmark_overlap``, keeping the columns of ``docs``."""
    aliased = AliasedFrame(docs, "doc_id", "text")
    flagged = find_benchmark_overlap(aliased.rows, benchmark, min_match, min_coverage)
    return aliased.restore(flagged.where("NOT contaminated"))


def _words(text: bytes) -> np.ndarray:
    normalized = unicodedata.normalize(
        "NFKC", text.decode("utf-8", "replace")
    ).casefold()
    return hash_words(_WORD.findall(normalized))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate items by their ``words``, and add a surrogate key (``item``) and ``seeds``."""

    @arrow_udf("array<long>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return to_list_array([_words(text) for text in iter_values(texts)], np.int64)

    @arrow_udf("array<long>")
    def compute_seeds(items: pa.Array) -> pa.Array:
        hashes = [
            rolling_hashes(item.view(np.uint64), min_match)
            for item in each_array(items)
        ]
        return to_list_array(hashes, np.int64)

    return (
        AliasedFrame(benchmark, "item_id", "text")
        .rows.select("item_id", tokenize(to_utf8_bytes()).alias("words"))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {"seeds": compute_seeds("words"), "item": monotonically_increasing_id()}
        )
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the items' seeds. Each seed sets three bits in one 64-bit slot."""
    seeds = items.select(explode("seeds").alias("seed"))
    slot_bits = min(seeds.count().bit_length() + 2, _MAX_SLOT_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    slot_masks = (
        seeds.groupBy(
            *aliased_exprs(slot=f"shiftrightunsigned(seed, {64 - slot_bits})")
        )
        .agg(*aliased_exprs(bits=f"bit_or({mask_expr})"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots.view(np.uint64)


def _bloom_might_contain(slots: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slot = slots[seeds >> (65 - len(slots).bit_length())]
    first, second, third = (
        slot >> (seeds >> shift & 63) for shift in _BLOOM_PROBE_SHIFTS
    )
    return (first & second & third & 1).astype(bool)


def _extract_excerpts(
    seed_filter: np.ndarray, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each document's candidate seeds and their words, with a gap marker after each run."""
    for chunk in split_batches(batches, _CHUNK_BYTES):
        row_indices = []
        seeds = []
        excerpts = []
        positions = []
        for row_index, text in enumerate(iter_values(chunk["text"])):
            words = _words(text)
            ngram_hashes = rolling_hashes(words, min_match)
            is_candidate = _bloom_might_contain(seed_filter, ngram_hashes)
            if is_candidate.any():
                is_covered = np.convolve(is_candidate, np.ones(min_match, bool))
                word_indices = np.flatnonzero(
                    is_covered | np.append(False, is_covered[:-1])
                )
                row_indices.append(row_index)
                seeds.append(np.unique(ngram_hashes[is_candidate]))
                excerpts.append(
                    np.where(is_covered[word_indices], words[word_indices], _GAP_MARKER)
                )
                positions.append(word_indices)
        yield (
            chunk.select(DOC_KEY)
            .take(pa.array(row_indices, pa.int64()))
            .append_column("seeds", to_list_array(seeds, np.int64))
            .append_column("excerpt", to_list_array(excerpts, np.int64))
            .append_column("positions", to_list_array(positions, np.int32))
        )


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (document, ``item``) pairs whose shared seeds could reach ``min_coverage``.

    A phrase common to many items would join each of them to much of the corpus. If such phrases
    alone can't cover enough of an item, they are excluded from the join and assumed to match.
    """
    occurrences = items.select("item", size("words").alias("size"), posexplode("seeds"))
    occurrences = occurrences.withColumnRenamed("col", "seed")
    seed_flags = occurrences.groupBy("seed").agg(
        *aliased_exprs(stock=f"count(*) > {_COMMON_PHRASE_ITEM_THRESHOLD}")
    )
    occurrences = lookup(occurrences, seed_flags, "seed")
    common_positions_expr = (
        f"flatten(collect_list(IF(stock, sequence(pos, pos + {min_match - 1}), NULL)))"
    )
    assumed_matches = (
        occurrences.groupBy("item", "size")
        .agg(*aliased_exprs(words=f"size(array_distinct({common_positions_expr}))"))
        .selectExpr("item", f"IF(words / size < {min_coverage}D, words, 0) AS assumed")
    )
    item_seeds = (
        lookup(occurrences, assumed_matches, "item")
        .where("assumed = 0 OR NOT stock")
        .groupBy("seed", "item", "size", "assumed")
        .agg(*aliased_exprs(words=f"count(*) * {min_match}"))
    )
    doc_seeds = excerpts.select(*DOC_KEY, explode("seeds").alias("seed"))
    return (
        lookup(doc_seeds, item_seeds, "seed", must_match=True)
        .groupBy(*DOC_KEY, "item")
        .agg(*aliased_exprs(reach="(sum(words) + max(assumed)) / max(size)"))
        .where(col("reach") >= min_coverage)
        .drop("reach")
    )


def _compute_tilings(
    items: pa.Array, excerpts: pa.Array, positions: pa.Array, min_match: int
) -> pa.Array:
    tilings = []
    for item, excerpt, doc_positions in zip(
        *map(each_array, (items, excerpts, positions))
    ):
        tiles = greedy_string_tiling(
            item.view(np.uint64), excerpt.view(np.uint64), min_match
        )
        tilings.append(
            [
                (item_start, int(doc_positions[offset]), length)
                for item_start, offset, length in tiles
            ]
        )
    fields = dict.fromkeys(("item_start", "doc_start", "length"), pa.int32())
    return pa.array(tilings, pa.list_(pa.struct(fields)))
