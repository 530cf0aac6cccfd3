"""Count text fingerprints across a corpus and merge repeated ranges into spans."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_if,
    inline,
    sort_array,
    struct,
)

from claimsflow.llm.batches import split_batches, iter_values, find_run_starts
from claimsflow.llm.corpus import DOC_KEY, Corpus, to_utf8_bytes
from claimsflow.llm.hashing import hash_documents
from claimsflow.session import shuffle_partitions

# Maps a text to equal-length arrays: unsigned ``fingerprint`` values and their positions.
Fingerprinter = Callable[[bytes], dict[str, np.ndarray]]

EMPTY_SPANS_EXPR = "CAST(array() AS array<struct<start: int, end: int>>)"

_CHUNK_BYTES = 4 << 20


def find_repeated_fingerprints(
    corpus: Corpus,
    fingerprinter: Fingerprinter,
    position_cols: tuple[str, ...],
    min_copies: int,
) -> DataFrame:
    """Return every occurrence of each fingerprint that appears at least ``min_copies`` times.

    Rows contain ``DOC_KEY``, ``fingerprint``, the integer columns named in ``position_cols``,
    ``seen_before`` (whether it also occurs in a document with a smaller id) and ``copies``.

    Counts are pre-aggregated per chunk of documents to limit skew. An occurrence already known to
    be a duplicate within its chunk needs no global count, so it is partitioned by document and its
    ``copies`` is null; its weight is added to the chunk's first occurrence. A hot fingerprint, such
    as one shared by a third of the documents, therefore reaches its partition once per chunk.
    Occurrences are shuffled as one row of arrays per chunk and partition, which is much more
    compact than one row per occurrence.
    """
    num_partitions = shuffle_partitions(corpus.rows.sparkSession)
    column_types = dict.fromkeys(("fingerprint", *DOC_KEY), "long") | dict.fromkeys(
        ("weight", *position_cols), "int"
    )

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            columns = _extract_occurrences(chunk, fingerprinter, position_cols)
            columns["weight"] = _compute_occurrence_weights(
                columns["fingerprint"], columns["doc_rank"], min_copies
            )
            doc_hashes = hash_documents(columns["doc_rank"], columns["digest"])
            partition_keys = np.where(
                columns["weight"] > 0, columns["fingerprint"], doc_hashes
            )
            partition_ids = ((partition_keys >> 24) % num_partitions).astype(
                np.min_scalar_type(num_partitions)
            )
            order = np.argsort(partition_ids, kind="stable")
            starts = find_run_starts(partition_ids[order])
            offsets = np.append(starts, len(order)).astype(np.int32)
            arrays = {
                name: pa.ListArray.from_arrays(offsets, columns[name][order])
                for name in column_types
            }
            yield pa.record_batch(
                {"task": partition_ids[order[starts]].astype(np.int32), **arrays}
            )

    schema = ", ".join(
        [
            "task int",
            *(f"{name} array<{dtype}>" for name, dtype in column_types.items()),
        ]
    )
    # Sort so that a retried task produces the same chunks.
    packed = (
        corpus.rows.select(*DOC_KEY, to_utf8_bytes())
        .sortWithinPartitions(*DOC_KEY)
        .mapInArrow(partition_occurrences, schema)
    )
    unpacked = inline(arrays_zip(*column_types))
    occurrences = packed.repartitionById(num_partitions, "task").select(
        "task", unpacked
    )
    fingerprint_window = Window.partitionBy("fingerprint", "task")
    counted = occurrences.withColumns(
        {
            "copies": F.sum("weight").over(fingerprint_window),
            "first_rank": F.min("doc_rank").over(fingerprint_window),
        }
    )
    return counted.where(f"weight = 0 OR copies >= {min_copies}").selectExpr(
        *DOC_KEY,
        "fingerprint",
        *position_cols,
        "weight = 0 OR doc_rank > first_rank AS seen_before",
        "IF(weight > 0, copies, NULL) AS copies",
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges into sorted ``spans`` per ``DOC_KEY``."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(running_window))
        .groupBy(*DOC_KEY, "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("bounds")).alias("spans"))
    )


def _extract_occurrences(
    chunk: pa.RecordBatch, fingerprinter: Fingerprinter, position_cols: tuple[str, ...]
) -> dict[str, np.ndarray]:
    doc_results = [fingerprinter(text) for text in iter_values(chunk["text"])]
    counts = [len(result["fingerprint"]) for result in doc_results]

    def concat_column(name: str) -> np.ndarray:
        return np.concatenate([result[name] for result in doc_results])

    return {
        "fingerprint": concat_column("fingerprint").view(np.int64),
        **{name: np.repeat(chunk[name].to_numpy(), counts) for name in DOC_KEY},
        **{name: concat_column(name).astype(np.int32) for name in position_cols},
    }


def _compute_occurrence_weights(
    fingerprints: np.ndarray, ranks: np.ndarray, min_copies: int
) -> np.ndarray:
    """Return the number of occurrences each entry represents, or 0 for known duplicates."""
    order = np.argsort(fingerprints)
    starts = find_run_starts(fingerprints[order])
    counts = np.diff(starts, append=len(order))
    first_indices = np.minimum.reduceat(order, starts)
    is_later_doc = ranks[order] > np.repeat(ranks[first_indices], counts)
    is_duplicate = is_later_doc & np.repeat(counts >= min_copies, counts)
    weights = np.ones(len(order), np.int32)
    weights[order[is_duplicate]] = 0
    weights[first_indices] += np.add.reduceat(is_duplicate, starts, dtype=np.int32)
    return weights
