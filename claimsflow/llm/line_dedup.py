"""Remove blocks of lines that a document shares with an earlier, overlapping document."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import iter_values, each_array
from claimsflow.llm.corpus import DOC_KEY, DOC_KEY_FIELDS, Corpus, materialize
from claimsflow.llm.line_search import (
    BLANK_LINE_HASH,
    OUR_GAP,
    Tile,
    find_nonblank_blocks,
)
from claimsflow.llm.repeats import EMPTY_SPANS_EXPR, merge_ranges
from claimsflow.operators.dedupe import first_per_key
from claimsflow.operators.joins import lookup, semi_join
from claimsflow.session import shuffle_partitions

# Approximate number of lines a task indexes at once. Larger buckets are split into several tiles.
_TILE_LINES = 250_000
_BUCKET_EXPR = "xxhash64(first) AS shelf"
_EMPTY_LINES_EXPR = "CAST(array() AS array<int>)"
_SEARCH_LIST_COLUMNS = ("standing", "shared", "sizes", "probes", "shelves")


def remove_shared_lines(docs: DataFrame, min_overlap_bytes: int = 20) -> DataFrame:
    """Align overlapping documents with patience diff and remove matched lines from the later one.

    Lines are split on line feeds and compared without surrounding whitespace. A document overlaps
    an earlier one if the lines they share total at least ``min_overlap_bytes`` or half its size.

    Each shared line maps to the first document containing it. The rarest line identifies the most
    likely source, which is aligned first. The remaining lines are aligned with the documents where
    they, or their runs of short lines, first occur, so a duplicate needs few alignments regardless
    of the number of copies. Any lines still remaining are aligned with every earlier document that
    the full document overlaps.

    Adds ``n_lines``, ``removed`` (maximal line spans, zero-based, end-exclusive) and ``kept_text``.
    Alignment uses the original input documents, so every distinct line is kept in the first
    document containing it. All-blank blocks are kept, as are blocks that no alignment matches.

    A null text has no lines and stays null; an empty text is one blank line. Duplicate rows count
    as one document and are not deduplicated against each other. Different texts with the same id
    are ordered by hash, and null ids sort last. See ``claimsflow.llm`` for the handling of other
    columns and empty tables.
    """
    corpus = Corpus(docs)
    hashed_docs = materialize(_outlines(corpus))
    shared = materialize(_find_shared_lines(hashed_docs, min_overlap_bytes))
    spans = materialize(
        _find_spans_from_first_occurrences(hashed_docs, shared, min_overlap_bytes)
    )
    additional_spans = _align_with_all_earlier(hashed_docs, shared, spans)
    blocks = spans.select(*DOC_KEY, inline("spans")).union(additional_spans)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    remove_spans_udf = arrow_udf(
        _remove_line_spans, "n_lines long, kept binary"
    ).asNondeterministic()
    docs_with_spans = corpus.joined(materialize(merge_ranges(blocks)))
    return corpus.restore(
        docs_with_spans.withColumn(
            "cut", remove_spans_udf(col("text").cast("binary"), "spans")
        ),
        n_lines="cut.n_lines",
        removed=f"coalesce(spans, {EMPTY_SPANS_EXPR})",
        kept_text="string(cut.kept)",
    )


def _outlines(corpus: Corpus) -> DataFrame:
    """Return one row per document with its line hashes (``lines``) and byte lengths (``sizes``)."""
    trimmed_expr = (
        r"transform(split(text, '\n'), line -> btrim(line, ' \t\r')) AS trimmed"
    )
    return (
        corpus.rows.where("text IS NOT NULL")
        .selectExpr(*DOC_KEY, trimmed_expr)
        .selectExpr(
            *DOC_KEY,
            f"transform(trimmed, line -> IF(line = '', {BLANK_LINE_HASH}, xxhash64(line))) AS lines",
            "transform(trimmed, line -> octet_length(line)) AS sizes",
        )
        .dropDuplicates(list(DOC_KEY))
    )


def _find_shared_lines(hashed_docs: DataFrame, min_overlap_bytes: int) -> DataFrame:
    """Return each non-blank ``line`` that also occurs in an earlier document.

    Rows include ``DOC_KEY``, ``pos`` and ``size``. ``holders`` is the line's document frequency,
    ``first`` is the first document containing it, and ``needed`` is the overlap threshold in bytes.
    """
    line_stats = (
        hashed_docs.select(*DOC_KEY, explode(array_distinct("lines")).alias("line"))
        .groupBy("line")
        .agg(count("*").alias("holders"), F.min(struct(*DOC_KEY)).alias("first"))
        .where("holders > 1")
    )
    lines = (
        hashed_docs.withColumn(
            "total", expr("aggregate(sizes, 0L, (total, size) -> total + size)")
        )
        .select(*DOC_KEY, "total", posexplode(arrays_zip("lines", "sizes")))
        .selectExpr(*DOC_KEY, "total", "pos", "col.lines AS line", "col.sizes AS size")
        .where("size > 0")
    )
    threshold_expr = f"least({min_overlap_bytes}, ceil(total / 2)) AS needed"
    return (
        lookup(lines, line_stats, "line", must_match=True)
        .where(col("first") != struct(*DOC_KEY))
        .selectExpr(*DOC_KEY, "line", "pos", "size", "holders", "first", threshold_expr)
    )


def _find_spans_from_first_occurrences(
    hashed_docs: DataFrame, shared: DataFrame, min_overlap_bytes: int
) -> DataFrame:
    """Find ``spans`` matching each document's most likely source, then other first occurrences."""
    earlier_docs = hashed_docs.select(
        struct(*DOC_KEY).alias("first"), col("lines").alias("first_lines")
    )
    pairs = materialize(
        shared.groupBy(*DOC_KEY, "first")
        .agg(
            *aliased_exprs(
                overlap="sum(size) >= max(needed)",
                holders="min(holders)",
                places="collect_list(pos)",
            )
        )
        .where("overlap")
        .drop("overlap")
    )
    rarest_line_pairs = first_per_key(pairs, DOC_KEY, ["holders", "first"])
    source_pairs = rarest_line_pairs.selectExpr("*", f"{_EMPTY_LINES_EXPR} AS gone")
    source_blocks = materialize(
        _align_pairs(lookup(source_pairs, earlier_docs, "first"), hashed_docs)
    )
    candidate_pairs = (
        pairs.drop("holders")
        .unionByName(_find_shared_runs(hashed_docs, min_overlap_bytes))
        .groupBy(*DOC_KEY, "first")
        .agg(*aliased_exprs(places="flatten(collect_list(places))"))
    )
    other_pairs = lookup(
        candidate_pairs,
        source_blocks.selectExpr(*DOC_KEY, _removed_lines_sql("blocks")),
        *DOC_KEY,
    )
    other_pairs = other_pairs.withColumn(
        "gone", coalesce("gone", expr(_EMPTY_LINES_EXPR))
    )
    other_pairs = other_pairs.where("size(array_except(places, gone)) > 0")
    other_blocks = _align_pairs(lookup(other_pairs, earlier_docs, "first"), hashed_docs)
    return merge_ranges(
        source_blocks.union(other_blocks).select(*DOC_KEY, inline("blocks"))
    )


def _find_shared_runs(hashed_docs: DataFrame, min_overlap_bytes: int) -> DataFrame:
    """Return the runs from ``_find_line_runs`` that also occur in an earlier document.

    ``places`` holds the run's line positions, and ``first`` is the first document containing it.
    """

    def find_runs(lines: pa.Array, sizes: pa.Array) -> pa.Array:
        runs_per_doc = [
            _find_line_runs(*doc, min_overlap_bytes)
            for doc in zip(*map(each_array, (lines, sizes)))
        ]
        run_type = pa.struct({"run": pa.binary(), "places": pa.list_(pa.int32())})
        return pa.array(runs_per_doc, pa.list_(run_type))

    find_runs_udf = arrow_udf(
        find_runs, "array<struct<run: binary, places: array<int>>>"
    )
    runs = (
        hashed_docs.where(
            f"exists(sizes, size -> size > 0 AND size < {min_overlap_bytes})"
        )
        .withColumn("runs", find_runs_udf.asNondeterministic()("lines", "sizes"))
        .select(*DOC_KEY, inline("runs"))
        .withColumn("run", xxhash64("run"))
    )
    first_occurrences = runs.groupBy("run").agg(F.min(struct(*DOC_KEY)).alias("first"))
    return (
        lookup(runs, first_occurrences, "run")
        .where(col("first") != struct(*DOC_KEY))
        .drop("run")
    )


def _find_line_runs(
    lines: np.ndarray, sizes: np.ndarray, min_bytes: int
) -> list[tuple[bytes, list[int]]]:
    """From each line, find the shortest run of two or more non-blank lines reaching ``min_bytes``.

    Runs with no line shorter than ``min_bytes`` are skipped, as each of their lines already meets
    the overlap threshold.
    """
    positions = np.flatnonzero(sizes)
    lines, sizes = lines[positions], sizes[positions]
    cumulative_bytes = np.cumsum(sizes)
    last_indices = np.searchsorted(
        cumulative_bytes, cumulative_bytes - sizes + min_bytes
    )
    ends = np.maximum(last_indices, np.arange(len(positions)) + 1) + 1
    return [
        (lines[start:end].tobytes(), positions[start:end].tolist())
        for start, end in enumerate(ends)
        if end <= len(positions) and sizes[start:end].min() < min_bytes
    ]


def _align_with_all_earlier(
    hashed_docs: DataFrame, shared: DataFrame, spans: DataFrame
) -> DataFrame:
    """Find the lines outside ``spans`` that align with any earlier overlapping document.

    Returns each line as a ``start`` and ``end``. Documents that search for the same lines in the
    same layout share one search. It finds the first document matching each line, and the line is
    removed from every searching document after that one. This avoids a row per document pair.
    """
    query_docs = materialize(_find_docs_to_search(hashed_docs, shared, spans))
    searches = first_per_key(query_docs, ["search_id"], DOC_KEY)
    first_matches = (
        _build_tiles(hashed_docs, shared, searches)
        .mapInArrow(_search_tiles, f"search_id long, place long, {DOC_KEY_FIELDS}")
        .groupBy("search_id", "place")
        .agg(F.min(struct(*DOC_KEY)).alias("first"))
        .groupBy("search_id")
        .agg(*aliased_exprs(taken="collect_list(struct(place, first))"))
    )
    earlier_matches_expr = (
        f"filter(taken, one -> one.first < struct({', '.join(DOC_KEY)}))"
    )
    return (
        lookup(
            query_docs.select(*DOC_KEY, "search_id", "places"),
            materialize(first_matches),
            "search_id",
        )
        .selectExpr(
            *DOC_KEY,
            f"explode(transform({earlier_matches_expr}, one -> int(places[one.place]))) AS start",
        )
        .selectExpr("*", "start + 1 AS end")
    )


def _find_docs_to_search(
    hashed_docs: DataFrame, shared: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the documents that may have removable lines outside ``spans``.

    Each row includes the fields from ``_build_search`` and a ``search_id``.
    """
    shared_by_doc = (
        shared.groupBy(*DOC_KEY, "needed")
        .agg(
            *aliased_exprs(
                shared=f"collect_list(struct(line, pos, size, holders, {_BUCKET_EXPR}))",
                shared_bytes="sum(size)",
            )
        )
        .where("shared_bytes >= needed")
    )
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("places", *_SEARCH_LIST_COLUMNS)
    )
    plan_udf = arrow_udf(
        _plan_searches, f"{array_fields}, needed long"
    ).asNondeterministic()
    pending_docs = (
        lookup(shared_by_doc, spans, *DOC_KEY)
        .selectExpr(
            *DOC_KEY,
            "needed",
            "shared",
            _removed_lines_sql(f"coalesce(spans, {EMPTY_SPANS_EXPR})"),
        )
        .where("size(array_except(shared.pos, gone)) > 0")
    )
    return (
        lookup(pending_docs, hashed_docs.select(*DOC_KEY, "lines"), *DOC_KEY)
        .select(*DOC_KEY, plan_udf("lines", "gone", "shared", "needed").alias("search"))
        .select(*DOC_KEY, "search.*")
        .withColumn(
            "search_id", xxhash64(to_json(struct(*_SEARCH_LIST_COLUMNS, "needed")))
        )
    )


def _plan_searches(
    lines: pa.Array, left_out: pa.Array, shared: pa.Array, needed: pa.Array
) -> pa.Array:
    searches = map(
        _build_search,
        each_array(lines),
        each_array(left_out),
        iter_values(shared),
        iter_values(needed),
    )
    array_fields = dict.fromkeys(
        ("places", *_SEARCH_LIST_COLUMNS), pa.list_(pa.int64())
    )
    return pa.array(list(searches), pa.struct(array_fields | {"needed": pa.int64()}))


def _build_search(
    lines: np.ndarray, gone: np.ndarray, shared: list[dict], needed: int
) -> dict:
    """Build the search for earlier documents that match a document's remaining lines.

    A candidate must contain a remaining line (``standing``) and ``needed`` bytes of ``shared``.
    Every candidate contains one of the ``probes``. These are the remaining shared lines or, if more
    selective, all shared lines except the most frequent ones that together fall below the overlap
    threshold. ``places`` holds the positions of the remaining lines, with each run of lines found
    in no earlier document collapsed into one gap marker.
    """
    doc_freqs = {entry["line"]: entry["holders"] for entry in shared}
    bucket_by_line = {entry["line"]: entry["shelf"] for entry in shared}
    sizes = Counter()
    for entry in shared:
        sizes[entry["line"]] += entry["size"]
    positions = np.delete(np.arange(len(lines)), gone)
    query_lines = np.where(
        np.isin(lines[positions], [*doc_freqs, BLANK_LINE_HASH]),
        lines[positions],
        OUR_GAP,
    )
    is_gap = query_lines == OUR_GAP
    redundant_gaps = np.flatnonzero(is_gap[1:] & is_gap[:-1]) + 1
    probes = sorted(doc_freqs.keys() & query_lines.tolist())
    if all(sizes[line] >= needed for line in probes):
        sizes, needed = {}, 0
    else:
        lines_by_freq = sorted(doc_freqs, key=lambda line: (-doc_freqs[line], line))
        cumulative_bytes = accumulate(sizes[line] for line in lines_by_freq)
        rare_lines = [
            line
            for line, size in zip(lines_by_freq, cumulative_bytes)
            if size >= needed
        ]
        probes = min(
            probes,
            rare_lines,
            key=lambda probe_lines: sum(doc_freqs[line] for line in probe_lines),
        )
    return {
        "places": np.delete(positions, redundant_gaps),
        "standing": np.delete(query_lines, redundant_gaps),
        "shared": sorted(sizes),
        "sizes": [sizes[line] for line in sorted(sizes)],
        "probes": probes,
        "shelves": sorted({bucket_by_line[line] for line in probes}),
        "needed": needed,
    }


def _build_tiles(
    hashed_docs: DataFrame, shared: DataFrame, searches: DataFrame
) -> DataFrame:
    """Partition rows by tile, with each tile's documents in corpus order followed by its searches.

    A bucket (``shelf``) holds the documents containing any probe that first occurs in a given
    document. They are shuffled to the bucket once, regardless of how many searches need them, and
    each search is replicated to every tile of its buckets.
    """
    probes = searches.select(explode("probes").alias("line")).distinct()
    bucket_members = (
        semi_join(shared, probes)
        .select(expr(_BUCKET_EXPR), inline(array(struct(*DOC_KEY), "first")))
        .distinct()
    )
    bucket_docs = materialize(
        lookup(bucket_members, hashed_docs.select(*DOC_KEY, "lines"), *DOC_KEY)
    )
    tile_counts = bucket_docs.groupBy("shelf").agg(
        *aliased_exprs(tiles=f"ceil(sum(size(lines)) / {_TILE_LINES})")
    )
    tiled_docs = lookup(bucket_docs, tile_counts, "shelf").select(
        "shelf", pmod(xxhash64(*DOC_KEY), "tiles").alias("tile"), *DOC_KEY, "lines"
    )
    search_columns = ["search_id", "standing", "shared", "sizes", "needed"]
    bucket_searches = searches.select(
        explode("shelves").alias("shelf"), *search_columns
    )
    tiled_searches = lookup(bucket_searches, tile_counts, "shelf").selectExpr(
        "shelf", "explode(sequence(0, tiles - 1)) AS tile", *search_columns
    )
    # Search rows are small but expensive to process, so partitions must not be coalesced by size.
    return (
        tiled_docs.unionByName(tiled_searches, allowMissingColumns=True)
        .repartition(shuffle_partitions(shared.sparkSession), "shelf", "tile")
        .sortWithinPartitions("shelf", "tile", asc_nulls_first("search_id"), *DOC_KEY)
    )


def _search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matches = _iter_matched_positions(_iter_tile_rows(batches))
    while chunk := list(islice(matches, 10_000)):
        columns = [pa.array(column, pa.int64()) for column in zip(*chunk)]
        yield pa.record_batch(columns, ["search_id", "place", *DOC_KEY])


def _iter_tile_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        columns = (
            (
                column.to_numpy(zero_copy_only=False)
                if pa.types.is_nested(column.type)
                else iter_values(column)
            )
            for column in batch.columns
        )
        names = batch.schema.names
        yield from (dict(zip(names, row)) for row in zip(*columns))


def _iter_matched_positions(rows: Iterable[dict]) -> Iterator[tuple[int, ...]]:
    """Yield the search id, position in ``standing`` and first matching ``DOC_KEY`` in each tile."""
    for _, tile_rows in groupby(rows, itemgetter("shelf", "tile")):
        doc_keys, hashed_docs, tile = [], [], None
        for row in tile_rows:
            if row["search_id"] is None:
                doc_keys.append(itemgetter(*DOC_KEY)(row))
                hashed_docs.append(row["lines"])
            elif hashed_docs:
                tile = tile or Tile(hashed_docs)
                overlap_args = row["shared"], row["sizes"], row["needed"]
                for pos, doc_idx in tile.first_takers(
                    row["standing"].tolist(), *overlap_args
                ).items():
                    yield row["search_id"], pos, *doc_keys[doc_idx]


def _removed_lines_sql(spans_expr: str) -> str:
    return f"flatten(transform({spans_expr}, span -> sequence(span.start, span.end - 1))) AS gone"


def _align_pairs(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Return each pair's ``blocks`` shared with ``first_lines``, skipping positions in ``gone``."""
    pairs_with_lines = lookup(pairs, hashed_docs.select(*DOC_KEY, "lines"), *DOC_KEY)
    align_udf = arrow_udf(
        _align_batch, "array<struct<start: int, end: int>>"
    ).asNondeterministic()
    return pairs_with_lines.select(
        *DOC_KEY, align_udf("lines", "gone", "first_lines").alias("blocks")
    )


def _align_batch(later: pa.Array, left_out: pa.Array, earlier: pa.Array) -> pa.Array:
    alignments = []
    for lines, removed_positions, earlier_lines in zip(
        *map(each_array, (later, left_out, earlier))
    ):
        positions = np.delete(np.arange(len(lines)), removed_positions).tolist()
        blocks = find_nonblank_blocks(
            np.delete(lines, removed_positions).tolist(), earlier_lines.tolist()
        )
        alignments.append(
            [(positions[block[0]], positions[block[-1]] + 1) for block in blocks]
        )
    return pa.array(
        alignments, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )


def _remove_line_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    line_counts, kept_texts = [], []
    for text, spans in zip(iter_values(texts), iter_values(removed)):
        line_counts.append(0 if text is None else text.count(b"\n") + 1)
        if spans:
            lines = text.split(b"\n")
            for span in reversed(spans):
                del lines[span["start"] : span["end"]]
            text = b"\n".join(lines)
        kept_texts.append(text)
    columns = [pa.array(line_counts, pa.int64()), pa.array(kept_texts, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_lines", "kept"])
