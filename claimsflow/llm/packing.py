"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are hashed into a count vector, which a fixed random projection reduces to a
low-dimensional point. Documents are range-sorted by that point's position on a Hilbert curve,
concatenated in that order, and split into fixed-length sequences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import split_batches, iter_values, to_list_array
from claimsflow.llm.corpus import DOC_KEY, DOC_KEY_FIELDS, Corpus, materialize
from claimsflow.llm.hilbert import hilbert_keys
from claimsflow.llm.tokens import Encoder, Vocabulary
from claimsflow.operators.joins import lookup
from claimsflow.operators.sequence import with_preceding_sum

_VECTOR_BITS = 11
_HASH_MULTIPLIER = 2654435761
_CHUNK_BYTES = 3 << 20
_PIECE_FIELDS = (
    "doc_id long, doc_tokens long, curve_key long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Split documents into pieces at sequence boundaries and return one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start`` and
    stored in ``ids`` as little-endian uint32. It is located at ``offset`` in ``sequence_id``.
    Sequences are numbered from 0 in ``curve_key`` order, and all but the last are full.

    Every document ends with the vocabulary's end token, so a null or empty text yields only that
    token. Every row is packed, including duplicates and rows with a null id. Ties on ``curve_key``
    are broken by id, then by text hash. Other columns are ignored, and empty input yields no rows.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 16:
        raise ValueError(
            "A sequence needs a token, and the curve from 2 to 16 dimensions."
        )
    id_type = vocabulary.id_type()
    text_expr = "make_valid_utf8(coalesce(text, '')) AS text"
    texts = Corpus(docs).rows.selectExpr(
        "bigint(doc_id) AS doc_id", *DOC_KEY, text_expr
    )
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})
    encoded = materialize(
        texts.mapInArrow(
            partial(_tokenize_batches, vocabulary, worker_cache, dimensions),
            f"doc_id long, {DOC_KEY_FIELDS}, doc_tokens long, curve_key long, tokens binary",
        ).withColumn("row", monotonically_increasing_id())
    )
    sort_keys = ("curve_key", *DOC_KEY, "row")
    token_counts = encoded.select(*sort_keys, "doc_tokens")
    positions = with_preceding_sum(
        token_counts, (), sort_keys, "doc_tokens", into="position"
    )
    docs_with_position = lookup(
        encoded.drop(*DOC_KEY), positions.select("row", "position"), "row"
    )
    return docs_with_position.mapInArrow(
        partial(_split_into_pieces, id_type, sequence_length), _PIECE_FIELDS
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Combine the pieces from ``pack_documents`` into one row per sequence.

    Each row has ``input_ids``, ``doc_ids`` and ``offsets``. A short sequence is padded to
    ``sequence_length`` unless its length is a power of two. ``n_tokens`` excludes padding.
    """

    @arrow_udf("array<long>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        padded_sequences = []
        for parts in iter_values(sequences):
            token_ids = np.frombuffer(b"".join(parts), "<u4")
            pad_length = (
                0
                if len(token_ids).bit_count() == 1
                else sequence_length - len(token_ids)
            )
            padded_sequences.append(np.append(token_ids, np.full(pad_length, pad_id)))
        return to_list_array(padded_sequences, np.int64)

    parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*aliased_exprs(n_tokens="sum(length)", parts=parts_expr))
        .select(
            "sequence_id",
            "n_tokens",
            concat_and_pad("parts.ids").alias("input_ids"),
            *aliased_exprs(doc_ids="parts.doc_id", offsets="parts.offset"),
        )
    )


def _tokenize_batches(
    vocabulary: Vocabulary,
    workplace: Broadcast,
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    projection = np.random.RandomState(0).standard_normal(
        (1 << _VECTOR_BITS, dimensions)
    )
    if "encoder" not in workplace.value:
        workplace.value["encoder"] = Encoder(vocabulary)
    encoder = workplace.value["encoder"]
    for chunk in split_batches(batches, _CHUNK_BYTES):
        tokens = encoder.encode(chunk["text"])
        documents = [np.frombuffer(packed, encoder.id_type) for packed in tokens]
        yield (
            chunk.drop_columns("text")
            .append_column("doc_tokens", pa.array(map(len, documents), pa.int64()))
            .append_column(
                "curve_key", pa.array(_compute_curve_keys(documents, projection))
            )
            .append_column("tokens", pa.array(tokens, pa.binary()))
        )
    # The worker outlives this task and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def _compute_curve_keys(
    documents: list[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    points = np.empty((len(documents), projection.shape[1]))
    for point, token_ids in zip(points, documents):
        buckets = token_ids.astype(np.uint32) * _HASH_MULTIPLIER >> (32 - _VECTOR_BITS)
        # Square roots of relative frequencies down-weight common tokens and give a unit vector.
        point[:] = (
            np.sqrt(np.bincount(buckets, minlength=len(projection)) / len(token_ids))
            @ projection
        )
    bits = 63 // projection.shape[1]
    # Coordinates are roughly standard normal, so this approximate CDF spreads them evenly.
    quantiles = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_keys(quantiles * (2**bits - 1), bits)


def _split_into_pieces(
    id_type: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _CHUNK_BYTES, column="tokens"):
        doc_starts = chunk["position"].to_numpy()
        doc_ends = doc_starts + chunk["doc_tokens"].to_numpy()
        first_sequence_ids = doc_starts // sequence_length
        piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        sequence_ids = (
            np.arange(len(doc_indices))
            + (first_sequence_ids - (np.cumsum(piece_counts) - piece_counts))[
                doc_indices
            ]
        )
        positions = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - positions
        )
        starts = positions - doc_starts[doc_indices]
        token_ids = [
            np.frombuffer(packed, id_type).astype("<u4")
            for packed in iter_values(chunk["tokens"])
        ]
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(doc_indices)
                    for name in ("doc_id", "doc_tokens", "curve_key")
                },
                "start": starts,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": positions % sequence_length,
                "ids": [
                    token_ids[doc_idx][start : start + n].tobytes()
                    for doc_idx, start, n in zip(doc_indices, starts, lengths)
                ],
            }
        )
