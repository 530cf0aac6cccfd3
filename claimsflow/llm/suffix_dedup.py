"""Deduplicate byte substrings across a corpus using a partitioned suffix array.

Sorting every suffix would shuffle a hundred times the corpus size, so the array is sparse:

1. Each minimum-length substring has an *anchor*, the position of its smallest n-gram hash (its
   minimizer). Equal substrings have the same anchor offset, and adjacent ones usually share an
   anchor. The substrings of one anchor form a *piece* of text. A piece whose n-gram occurs only
   once cannot contain a duplicate.
2. The remaining pieces are partitioned by n-gram. Each task sorts the suffixes at their anchors,
   and those of the reversed text, with deep-shallow sorting.
3. Two substrings are equal if and only if their anchors' suffixes match far enough in both
   directions, as given by the two longest common prefix (LCP) arrays.

Hashes are used only to route pieces. Every removal is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, inline

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import split_batches, iter_values
from claimsflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    Corpus,
    materialize,
    to_utf8_bytes,
)
from claimsflow.llm.deep_shallow import sort_suffixes
from claimsflow.llm.hashing import hash_documents, rolling_hashes, hash_rows
from claimsflow.llm.repeats import (
    EMPTY_SPANS_EXPR,
    find_repeated_fingerprints,
    merge_ranges,
)
from claimsflow.operators.joins import lookup
from claimsflow.session import shuffle_partitions

# A piece's byte range in its document, and the offset of its anchor within the piece.
_POSITION_COLUMNS = ("start", "end", "lead")
_Positions = dict[str, np.ndarray]
_RANGE_COLUMNS = (*DOC_KEY, "start", "end")
_RANGE_FIELDS = f"{DOC_KEY_FIELDS}, start int, end int"
_PIECE_FIELDS = f"{_RANGE_FIELDS}, lead int, bucket long, content binary"

_STRINGS_PER_BLOCK = 1 << 18
_CHUNK_BYTES = 8 << 20
_PIECES_PER_CUT = 200_000
_PIECES_PER_SORT = 20_000
_PIECES_PER_SPLIT = 2_000
# An n-gram is a hot key if its piece count exceeds the per-task average, clamped to these bounds.
_CROWD_BOUNDS = (500, 100_000)
_MAX_HOT_NGRAMS = 1 << 20


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same document,
    including overlaps. Substrings never span documents and are matched against the original input.
    The result is exact.

    Adds ``removed`` (maximal UTF-8 byte spans, zero-based and end-exclusive) and ``kept`` (the
    remaining bytes). A span may split a character; decode with ``make_valid_utf8(string(kept))``.

    Null text is treated as empty, and a text shorter than ``min_length`` is unchanged. Duplicate
    rows count as one document and are not deduplicated against each other. Different texts with the
    same id are ordered by hash, and null ids sort last; see ``claimsflow.llm`` for the handling of
    other columns and empty tables.
    """
    if min_length < 1:
        raise ValueError("A repeated string needs at least one byte.")
    corpus = Corpus(docs)
    shared_pieces, hot_ngrams = _find_shared_pieces(corpus, min_length)
    duplicate_ranges = (
        lookup(
            corpus.rows.select(*DOC_KEY, to_utf8_bytes()),
            shared_pieces,
            *DOC_KEY,
            must_match=True,
        )
        .sortWithinPartitions(*DOC_KEY)
        .mapInArrow(partial(_bucket_pieces, min_length, hot_ngrams), _PIECE_FIELDS)
        .repartition("bucket")
        .sortWithinPartitions("bucket", *DOC_KEY, "start")
        .mapInArrow(partial(_find_repeats_by_bucket, min_length), _RANGE_FIELDS)
    )
    return corpus.restore(
        corpus.joined(materialize(merge_ranges(duplicate_ranges))),
        removed=f"coalesce(spans, {EMPTY_SPANS_EXPR})",
        kept=arrow_udf(_remove_byte_spans, "binary")(to_utf8_bytes(), "spans"),
    )


def _find_shared_pieces(
    corpus: Corpus, min_length: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's ``pieces`` with a repeated n-gram, and the hashes of the hot n-grams.

    The hot n-gram list affects performance only, so it is safe to cap its size.
    """
    occurrences = find_repeated_fingerprints(
        corpus,
        partial(_extract_anchored_pieces, min_length),
        _POSITION_COLUMNS,
        min_copies=2,
    )
    aggregations = aliased_exprs(
        pieces="sort_array(collect_list(struct(start, end, lead)))",
        frequent=f"collect_set(IF(copies > {_CROWD_BOUNDS[0]}, struct(copies, fingerprint), NULL))",
    )
    shared_pieces = materialize(occurrences.groupBy(*DOC_KEY).agg(*aggregations))
    (num_pieces,) = shared_pieces.selectExpr("coalesce(sum(size(pieces)), 0)").first()
    skew_threshold = int(
        np.clip(
            num_pieces // shuffle_partitions(shared_pieces.sparkSession), *_CROWD_BOUNDS
        )
    )
    hot_ngrams = (
        shared_pieces.select(inline("frequent"))
        .where(col("copies") > skew_threshold)
        .distinct()
    )
    hot_ngrams = hot_ngrams.orderBy(desc("copies")).limit(_MAX_HOT_NGRAMS).toArrow()
    return shared_pieces.drop("frequent"), hot_ngrams["fingerprint"].to_numpy()


def _choose_ngram_length(min_length: int) -> int:
    """Choose the n-gram length. Longer n-grams match less often by chance but yield more pieces."""
    return -(-min_length // 3)


def _extract_anchored_pieces(min_length: int, text: bytes) -> _Positions:
    """Return the pieces of a text, each with the hash of the n-gram at its anchor."""
    ngram_length = _choose_ngram_length(min_length)
    ngrams_per_window = min_length - ngram_length + 1
    blocks = [np.empty((4, 0), np.int64)]
    for base in range(0, len(text) - min_length + 1, _STRINGS_PER_BLOCK):
        block = text[base : base + _STRINGS_PER_BLOCK + min_length - 1]
        hashes = rolling_hashes(np.frombuffer(block, np.uint8), ngram_length).view(
            np.int64
        )
        # Pack the position into the low bits so that the sliding minimum also gives the argmin.
        minimizers = hashes & (-1 << 32) | np.arange(len(hashes))
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        last = np.append(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]), len(minimizers) - 1
        )
        first = np.append(0, last[:-1] + 1)
        anchors = minimizers[first] & 0xFFFFFFFF
        blocks.append(
            [hashes[anchors], base + first, base + last + min_length, anchors - first]
        )
    return dict(
        zip(("fingerprint", *_POSITION_COLUMNS), np.concatenate(blocks, axis=1))
    )


def _bucket_pieces(
    min_length: int, crowds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each piece's ``content`` and a ``bucket`` that co-locates it with candidate duplicates.

    Pieces with a hot n-gram (listed in ``crowds``) are exploded into individual substrings, each
    bucketed by its full content. Known duplicates have null content and are bucketed by document.
    """
    for chunk in split_batches(batches, _CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        rows = pc.list_parent_indices(chunk["pieces"]).to_numpy()
        flattened = chunk["pieces"].flatten()
        all_positions = {
            name: flattened.field(name).to_numpy() for name in _POSITION_COLUMNS
        }
        all_positions |= {name: chunk[name].to_numpy()[rows] for name in DOC_KEY} | {
            "row": rows
        }
        # Process in chunks, since text with a short period has an anchor every few bytes.
        for positions in _chunk_positions(
            all_positions, np.arange(len(rows)), _PIECES_PER_CUT
        ):
            pieces = _with_content(texts, positions, _choose_ngram_length(min_length))
            is_hot = pc.is_in(pieces["bucket"], pa.array(crowds))
            should_split = pc.and_(is_hot, pieces["content"].is_valid())
            yield from _merge_overlapping_duplicates(
                pieces.filter(pc.invert(should_split))
            )
            for hot_positions in _chunk_positions(
                positions, np.flatnonzero(should_split), _PIECES_PER_SPLIT
            ):
                substrings = _explode_pieces(hot_positions, min_length)
                yield from _merge_overlapping_duplicates(
                    _with_content(texts, substrings, min_length)
                )


def _chunk_positions(
    places: _Positions, chosen: np.ndarray, size: int
) -> Iterator[_Positions]:
    for offset in range(0, len(chosen), size):
        yield {
            name: values[chosen[offset : offset + size]]
            for name, values in places.items()
        }


def _explode_pieces(places: _Positions, min_length: int) -> _Positions:
    """Explode pieces into one piece per ``min_length`` substring, anchored at its first byte."""
    counts = places["end"] - places["start"] - min_length + 1
    substrings = {name: values.repeat(counts) for name, values in places.items()}
    substrings["start"] += np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(
        counts
    )
    substrings["end"] = substrings["start"] + min_length
    substrings["lead"][:] = 0
    return substrings


def _with_content(texts: list[bytes], places: _Positions, gram: int) -> pa.RecordBatch:
    """Add content to pieces given in corpus order, bucketed by the ``gram`` bytes at each anchor."""
    rows, starts, ends, leads = (
        places[name].tolist() for name in ("row", *_POSITION_COLUMNS)
    )
    contents = [texts[row][start:end] for row, start, end in zip(rows, starts, ends)]
    ngrams = b"".join(
        content[lead : lead + gram] for content, lead in zip(contents, leads)
    )
    buckets = hash_rows(np.frombuffer(ngrams, np.uint8).reshape(-1, gram)).view(
        np.int64
    )
    pieces = {name: places[name] for name in (*_RANGE_COLUMNS, "lead")}
    return _blank_duplicate_pieces(
        pa.record_batch(
            {**pieces, "bucket": buckets, "content": pa.array(contents, pa.binary())}
        )
    )


def _blank_duplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Null the content of exact duplicates of an earlier piece and rebucket them by document."""
    codes = pieces["content"].dictionary_encode().indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1][codes]
    positions = np.stack([pieces[name].to_numpy() for name in (*DOC_KEY, "start")])
    is_duplicate = (positions != positions[:, first_indices]).any(axis=0)
    return (
        pieces.select([*_RANGE_COLUMNS, "lead"])
        .append_column(
            "bucket",
            pc.if_else(is_duplicate, hash_documents(*positions[:2]), pieces["bucket"]),
        )
        .append_column(
            "content",
            pieces["content"].take(pa.array(first_indices, mask=is_duplicate)),
        )
    )


def _merge_overlapping_duplicates(pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the pieces, merging runs of overlapping duplicates. Input must be in corpus order."""
    yield pieces.filter(pieces["content"].is_valid())
    duplicates = pieces.filter(pieces["content"].is_null())
    if duplicates:
        ranks, digests, starts, ends = (
            duplicates[name].to_numpy() for name in _RANGE_COLUMNS
        )
        extends_previous = (
            (starts[:-1] < starts[1:])
            & (starts[1:] <= ends[:-1])
            & (ends[:-1] < ends[1:])
        )
        is_boundary = (
            ~extends_previous
            | (ranks[1:] != ranks[:-1])
            | (digests[1:] != digests[:-1])
        )
        runs = duplicates.filter(np.append(True, is_boundary))
        yield runs.set_column(
            _RANGE_COLUMNS.index("end"),
            "end",
            pa.array(ends[np.append(is_boundary, True)]),
        )


def _find_repeats_by_bucket(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges from pieces sorted by bucket, a few complete buckets at a time."""
    buffered = None
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).select(_RANGE_COLUMNS)
        batch = batch.filter(batch["content"].is_valid())
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if len(buffered) < _PIECES_PER_SORT:
            continue
        buckets = buffered["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield _find_repeated_ranges(
                min_length, buffered.slice(0, last_bucket_start)
            )
        # The last bucket may continue in later batches, with a copy of the same substring per chunk.
        last_bucket = _blank_duplicate_pieces(buffered.slice(last_bucket_start)).cast(
            batch.schema
        )
        yield last_bucket.filter(last_bucket["content"].is_null()).select(
            _RANGE_COLUMNS
        )
        buffered = last_bucket.filter(last_bucket["content"].is_valid())
    if buffered:
        yield _find_repeated_ranges(min_length, buffered)


def _find_repeated_ranges(min_length: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Return the range covered by each piece's duplicate substrings, which overlap at its anchor."""
    ranks, digests, starts, ends, leads = (
        pieces[name].to_numpy() for name in (*DOC_KEY, *_POSITION_COLUMNS)
    )
    sizes = (ends - starts).astype(np.int64)
    text = np.frombuffer(
        b"".join(pieces["content"].to_numpy(zero_copy_only=False)), np.uint8
    )
    anchors = np.cumsum(sizes) - sizes + leads
    right_classes = _PrefixClasses(*sort_suffixes(text, anchors, sizes - leads))
    left_classes = _PrefixClasses(
        *sort_suffixes(text[::-1], len(text) - anchors, leads)
    )

    sort_keys = np.stack([starts + leads, digests, ranks])
    corpus_order = np.lexsort(sort_keys)
    anchor_ranks = np.empty(len(corpus_order), np.int64)
    anchor_ranks[corpus_order] = np.append(
        0, np.cumsum(np.diff(sort_keys[:, corpus_order]).any(axis=0))
    )
    max_left = leads[corpus_order]
    max_right = (sizes - leads)[corpus_order]

    left_extent, right_extent = np.zeros((2, len(anchor_ranks)), np.int32)
    for left_len in range(int(leads.max()) + 1):
        right_len = min_length - left_len
        candidates = corpus_order[(max_left >= left_len) & (max_right >= right_len)]
        substring_keys = left_classes.of(candidates, left_len) * (
            len(anchor_ranks) + 1
        ) + right_classes.of(candidates, right_len)
        _, first_indices, group_ids = np.unique(
            substring_keys, return_index=True, return_inverse=True
        )
        duplicates = candidates[
            anchor_ranks[candidates]
            > anchor_ranks[candidates[first_indices]][group_ids]
        ]
        left_extent[duplicates] = left_len
        right_extent[duplicates] = np.maximum(right_extent[duplicates], right_len)
    ranges = [
        ranks,
        digests,
        starts + leads - left_extent,
        starts + leads + right_extent,
    ]
    return pa.record_batch(ranges, pieces.select(_RANGE_COLUMNS).schema).filter(
        right_extent > 0
    )


class _PrefixClasses:
    """Assigns class ids to runs of suffix array entries that share a common prefix."""

    def __init__(self, order: np.ndarray, shared: np.ndarray):
        self._slots = np.argsort(order)
        self._shared = shared

    def of(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return class ids, equal for ``suffixes`` that share their first ``length`` bytes."""
        return np.cumsum(self._shared < length)[self._slots[suffixes]]


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    kept_texts = []
    for text, spans in zip(iter_values(texts), iter_values(removed)):
        bounds = [
            0,
            *(span[field] for span in spans or () for field in ("start", "end")),
            None,
        ]
        kept_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.array(kept_texts, pa.binary())
