"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from claimsflow.llm.batches import iter_values
from claimsflow.llm.corpus import DOC_KEY, Corpus, materialize, to_utf8_bytes
from claimsflow.llm.hashing import rolling_hashes, hash_words
from claimsflow.llm.repeats import (
    EMPTY_SPANS_EXPR,
    find_repeated_fingerprints,
    merge_ranges,
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, min_copies: int = 2
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Every window is hashed, and windows
    whose hash occurs at least ``min_copies`` times are merged into maximal intervals. Duplicates
    are detected on the original input, so the first document containing a passage always keeps it.
    The hash collision probability for two different windows is about 2**-64.

    Adds ``n_words``, ``removed`` (zero-based, end-exclusive word intervals) and ``kept_text``, which
    omits each removed word and its trailing whitespace.

    A null text has no words and an empty ``kept_text``. A text shorter than a window is unchanged.
    Repeats within one document, or between rows with the same id, are not removed. Null ids sort
    last; see ``claimsflow.llm`` for the handling of other columns and empty tables.
    """
    if window < 1 or min_copies < 2:
        raise ValueError(
            "A window needs at least one word, and a repeat at least two copies."
        )

    def hash_windows(text: bytes) -> dict[str, np.ndarray]:
        hashes = rolling_hashes(hash_words(text.split()), window)
        return {"fingerprint": hashes, "start": np.arange(len(hashes), dtype=np.int32)}

    corpus = Corpus(docs)
    duplicates = find_repeated_fingerprints(
        corpus, hash_windows, ("start",), min_copies
    ).where("seen_before")
    spans = materialize(
        merge_ranges(
            duplicates.selectExpr(*DOC_KEY, "start", f"start + {window} AS end")
        )
    )
    remove_spans_udf = arrow_udf(_remove_word_spans, "n_words long, kept binary")
    return corpus.restore(
        corpus.joined(spans).withColumn(
            "cut", remove_spans_udf(to_utf8_bytes(), "spans")
        ),
        n_words="cut.n_words",
        removed=f"coalesce(spans, {EMPTY_SPANS_EXPR})",
        kept_text="string(cut.kept)",
    )


def _remove_word_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    word_counts, kept_texts = [], []
    for text, spans in zip(iter_values(texts), iter_values(removed)):
        in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text, np.uint8))
        starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
        bounds = [
            0,
            *(
                starts[span[field]]
                for span in spans or ()
                for field in ("start", "end")
            ),
            None,
        ]
        word_counts.append(len(starts) - 1)
        kept_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    columns = [pa.array(word_counts, pa.int64()), pa.array(kept_texts, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_words", "kept"])
