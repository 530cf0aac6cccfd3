"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram present in a text is scaled
by its log-count ratio between good and bad texts, and a linear model with hinge loss is fitted to
these vectors by dual coordinate descent (Hsieh et al., 2008).

N-grams from three sequences are hashed into one feature space: words, character shapes, and flags
marking whether each word bigram occurred earlier in the text. Binary features ignore frequency, so
without the flags a phrase repeated a hundred times would look like a single occurrence.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, tanh, xxhash64

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import (
    iter_values,
    each_array,
    to_list_array,
    find_run_starts,
)
from claimsflow.llm.corpus import AliasedFrame, materialize, to_utf8_bytes
from claimsflow.llm.hashing import rolling_hashes, hash_words

_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_SHAPE_NGRAM_SIZE = 4
_REPETITION_NGRAM_SIZE = 8
_MAX_EPOCHS = 100
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a log-count ratio and a weight per hashed n-gram, plus a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, text: bytes) -> float:
        """Return the margin, positive for a good text. Training targets a magnitude of at least 1."""
        ngrams = _hash_ngrams(text, len(self.ratios).bit_length() - 1)
        return (
            float(self.weights[ngrams] @ _l2_normalise(self.ratios[ngrams])) + self.bias
        )


def train_quality_model(
    examples: DataFrame,
    hash_bits: int = 20,
    cost: float = 10.0,
    max_examples: int = 10_000,
    max_example_bytes: int = 64 << 20,
) -> QualityModel:
    """Train a model on ``text`` and ``label``, which is 1 for a good text and 0 for a bad one.

    N-grams are counted in Spark over all examples. The weights are fitted to a hash-based sample of
    whole texts, which stops at ``max_examples`` or once ``max_example_bytes`` is reached. The model
    has ``2 ** hash_bits`` features. A higher ``cost`` fits the sample more closely.

    Rows with a null or any other label are ignored, as are other columns. A null text is treated as
    empty, and duplicate rows each count. If either class is missing, every text scores 0.5.
    """
    if not 1 <= hash_bits <= 24:
        raise ValueError(
            "The model is sent to every task, so hash_bits must be from 1 to 24."
        )
    labelled = AliasedFrame(examples, "text", "label").rows.where("label IN (0, 1)")
    labelled = materialize(labelled.select(to_utf8_bytes(), col("label").cast("int")))
    if labelled.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(2), np.zeros(2), 0.0)

    @arrow_udf("array<int>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [_hash_ngrams(text, hash_bits) for text in iter_values(texts)], np.int32
        )

    ratios = _log_count_ratios(labelled, hash_bits)
    sample = _sample_examples(labelled, max_examples, max_example_bytes)
    sample = sample.select(
        "draw", "label", extract_ngrams("text").alias("grams")
    ).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    ngrams = list(each_array(sample["grams"]))
    vectors = [(ngrams[idx], _l2_normalise(ratios[ngrams[idx]])) for idx in order]
    signed_labels = 2.0 * sample["label"].to_numpy()[order] - 1
    return QualityModel(
        ratios, *_dual_coordinate_descent(vectors, signed_labels, len(ratios), cost)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score is a logistic function of the model's margin on the whole ``text`` and depends on
    nothing else. Null and empty texts are scored by the bias alone. See ``claimsflow.llm`` for the
    handling of other columns and empty tables.
    """

    @arrow_udf("double")
    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.margin(text) for text in iter_values(texts)], pa.float64()
        )

    aliased_docs = AliasedFrame(docs, "text")
    scored = aliased_docs.rows.withColumn(
        "score", (1 + tanh(compute_margins(to_utf8_bytes()))) / 2
    )
    return aliased_docs.restore(scored, score="score", predicted="int(score >= 0.5)")


def _hash_ngrams(text: bytes, hash_bits: int) -> np.ndarray:
    """Return the distinct hashed n-grams of a text."""
    unigrams = hash_words(text.split())
    bigrams = rolling_hashes(unigrams, 2)
    repetition_flags = np.full(len(bigrams), 2, np.uint8)
    repetition_flags[np.unique(bigrams, return_index=True)[1]] = 1
    char_shapes = np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8)
    hashes = np.concatenate(
        [
            unigrams,
            bigrams,
            rolling_hashes(repetition_flags, _REPETITION_NGRAM_SIZE),
            rolling_hashes(char_shapes, _SHAPE_NGRAM_SIZE),
        ]
    )
    ngrams = np.sort((hashes >> (64 - hash_bits)).astype(np.int32))
    return ngrams[find_run_starts(ngrams)]


def _l2_normalise(values: np.ndarray) -> np.ndarray:
    return values / (np.linalg.norm(values) or 1)


def _log_count_ratios(labelled: DataFrame, hash_bits: int) -> np.ndarray:
    """Compute the smoothed log-count ratio of each hashed n-gram.

    An n-gram seen in a single example gets 0, since it would only identify that example.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << hash_bits), np.int64)
        for batch in batches:
            for text, label in zip(
                iter_values(batch["text"]), iter_values(batch["label"])
            ):
                counts[label, _hash_ngrams(text, hash_bits)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"gram": seen, "bad": counts[0, seen], "good": counts[1, seen]}
        )

    totals = (
        labelled.mapInArrow(count_ngrams, "gram long, bad long, good long")
        .groupBy("gram")
        .agg(*aliased_exprs(bad="sum(bad)", good="sum(good)"))
        .where("bad + good > 1")
        .toArrow()
    )
    bad_counts, good_counts = (totals[name].to_numpy() + 1 for name in ("bad", "good"))
    ratios = np.zeros(1 << hash_bits, np.float32)
    ratios[totals["gram"].to_numpy()] = np.log(
        (good_counts / good_counts.sum()) / (bad_counts / bad_counts.sum())
    )
    return ratios


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample distinct examples in hash order until the row or byte limit is reached."""
    hashed = labelled.withColumn("draw", xxhash64("text", "label"))
    sizes = hashed.select("draw", octet_length("text").alias("size")).distinct()
    candidates = sizes.orderBy("draw").limit(max_examples).toArrow()
    cutoff_idx = min(
        np.searchsorted(np.cumsum(candidates["size"].to_numpy()), max_bytes),
        len(candidates) - 1,
    )
    return hashed.where(
        col("draw") <= candidates["draw"][cutoff_idx].as_py()
    ).dropDuplicates(["draw"])


def _dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared norm plus ``cost`` times the hinge loss.

    Each step solves for the dual variable of one sparse vector and updates the weights to match.
    """
    weights, bias = np.zeros(n_features), 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for idx in rng.permutation(len(vectors)):
            (ngrams, values), label = vectors[idx], signed_labels[idx]
            gradient = label * (weights[ngrams] @ values + bias) - 1
            new_dual = min(max(duals[idx] - gradient / hessian_diag[idx], 0), cost)
            if step := new_dual - duals[idx]:
                max_violation = max(max_violation, abs(gradient))
                duals[idx] = new_dual
                weights[ngrams] += step * label * values
                bias += step * label
        if max_violation < _TOLERANCE:
            break
    return weights.astype(np.float32), float(bias)
