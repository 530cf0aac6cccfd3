"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed. Backing off from each longer context costs an escape, whose count is the number of
distinct bytes observed there (method C; Moffat, 1990), and excludes those bytes from shorter
contexts. Below the empty context, all remaining bytes are equally likely. The predicted language
is the one that encodes the text in the fewest bits.

The model is static, and a context contains every byte observed in its longer contexts. An escape's
exclusions therefore depend only on its context and are precomputed into the escape cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    shiftright,
    unhex,
    when,
)

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.llm.batches import split_batches, iter_values, to_list_array
from claimsflow.llm.corpus import AliasedFrame, materialize, to_utf8_bytes
from claimsflow.operators.dedupe import drop_copies
from claimsflow.operators.joins import lookup

UNDETERMINED = "und"

# Pads the contexts at the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING = b"\xff"
_CHUNK_BYTES = 2 << 20
_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class ContextTree:
    """Bit costs for one language, by sorted key. A key is a sentinel 1 bit, then the bytes."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bit cost of each n-gram's last byte given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth in range(order, -1, -1):
            sentinel_bit = 1 << 8 * (depth + 1)
            keys = ngrams[pending] & (sentinel_bit - 1) | sentinel_bit
            indices, ngram_found = _search_sorted_keys(self.grams, keys)
            bits[pending[ngram_found]] += self.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted_keys(
                self.contexts, keys[~ngram_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
        return bits

    def extended(self, entries: pa.Table) -> "ContextTree":
        """Return a copy of this tree merged with same-language ``LanguageModel.overflow`` rows."""

        def merge_entries(
            keys: np.ndarray, bits: np.ndarray, escape: bool
        ) -> tuple[np.ndarray, ...]:
            new_rows = entries.filter(pc.equal(entries["escape"], escape))
            keys, indices = np.unique(
                np.append(keys, new_rows["key"].to_numpy()), return_index=True
            )
            return keys, np.append(bits, new_rows["bits"].to_numpy())[indices]

        return ContextTree(
            *merge_entries(self.grams, self.gram_bits, escape=False),
            *merge_entries(self.contexts, self.escape_bits, escape=True),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order.

    Contexts that exceed the trees' size limit are stored in ``overflow``, keyed by ``lang`` and
    ``key``. Its ``bits`` column is an n-gram's cost, or a context's escape cost if ``escape``
    is true.
    """

    order: int
    trees: dict[str, ContextTree]
    overflow: DataFrame | None = None

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return code lengths in bits per text (row) and language (column), ignoring overflow."""
        encoded = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        sizes = np.array([len(text) for text in texts])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits = tree.bits(unique_ngrams, self.order).take(indices)
            lengths[sizes > 0, column] = np.add.reduceat(bits, starts)
        return lengths


def train_language_model(
    train_df: DataFrame, order: int = 4, max_entries: int = 2_000_000
) -> LanguageModel:
    """Train a PPM model on ``text`` for each ``lang``, with contexts of up to ``order`` bytes.

    The trees are sent to every task, so they are capped at ``max_entries`` (context, byte) pairs.
    If the corpus has more, the least frequent contexts go to an overflow table, where
    ``identify_language`` looks them up. The cap does not affect results.

    Rows with no language or no text are ignored, as are other columns. Duplicate rows are counted
    each time. Empty training data produces a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "A context and its byte must fit a long, so the order is from 0 to 6."
        )
    counts_df = materialize(
        _count_ngrams(AliasedFrame(train_df, "text", "lang").rows, order)
    )
    fits_in_tree = col("standing") >= (
        min_level := _find_min_frequency_level(counts_df, max_entries)
    )
    costs_df = (
        materialize(_compute_bit_costs(counts_df))
        if min_level
        else _compute_bit_costs(counts_df)
    )
    tree_costs = costs_df.where(fits_in_tree).drop("standing").toArrow()
    languages = (
        counts_df.select("lang").distinct().toArrow() if min_level else tree_costs
    )
    trees = {}
    for language in sorted(languages["lang"].unique().to_pylist()):
        lang_costs = tree_costs.filter(pc.equal(tree_costs["lang"], language)).sort_by(
            "gram"
        )
        ngrams, ngram_bits, escape_bits = (
            column.to_numpy() for column in lang_costs.columns[1:]
        )
        contexts, first_indices = np.unique(ngrams >> 8, return_index=True)
        trees[language] = ContextTree(
            ngrams, ngram_bits, contexts, escape_bits[first_indices]
        )
    return LanguageModel(
        order,
        trees,
        (
            materialize(_to_overflow_entries(costs_df.where(~fits_in_tree)))
            if min_level
            else None
        ),
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``code_bits`` (the text's code length per language).

    The score is the text's likelihood in the predicted language, normalised over all languages.
    Ties are broken alphabetically. Text that is null or has no letters is labelled ``und`` with a
    score of 0, as is all text if the model has no languages. Only ``text`` is read; see
    ``claimsflow.llm`` for how other columns and empty tables are handled.
    """

    @arrow_udf("array<double>")
    def code_lengths(texts: pa.Array) -> pa.Array:
        return _compute_code_lengths(model, [pa.record_batch({"text": texts})])

    frame = AliasedFrame(docs_df, "text")
    if model.overflow is None:
        scored_df = frame.rows.withColumn("bits", code_lengths(to_utf8_bytes()))
    else:
        scored_df = _compute_code_lengths_with_overflow(frame.rows, model)
    scored_df = scored_df.withColumn(
        "languages", array(*map(lit, model.trees)).cast("array<string>")
    )
    has_letter = make_valid_utf8("text").rlike(r"\p{L}")
    scored_df = scored_df.withColumn("fewest", when(has_letter, array_min("bits")))
    best_language_sql = "get(languages, int(array_position(bits, fewest)) - 1)"
    normaliser_sql = (
        "aggregate(bits, 0D, (total, length) -> total + power(2, fewest - length))"
    )
    return frame.restore(
        scored_df,
        lang_pred=f"coalesce({best_language_sql}, '{UNDETERMINED}')",
        score=f"IF(fewest IS NULL, 0D, 1 / {normaliser_sql})",
        code_bits="map_from_arrays(languages, bits)",
    )


def _compute_code_lengths(
    model: LanguageModel, batches: list[pa.RecordBatch]
) -> pa.ListArray:
    """Return the code length in bits of each ``text`` under each of the model's trees."""
    chunks = split_batches(batches, _CHUNK_BYTES)
    lengths = [
        row for chunk in chunks for row in model.code_lengths(chunk["text"].to_pylist())
    ]
    return to_list_array(lengths, np.float64)


def _compute_code_lengths_with_overflow(
    docs_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Add ``bits``, the per-language code lengths of ``text``, using both trees and overflow.

    Texts are deduplicated and hash-partitioned into groups of a fixed target size. Each group
    fetches only the entries its n-grams may need, so task memory doesn't grow with the model.
    """
    local_model = replace(model, overflow=None)

    def extract_lookup_keys(group: pa.Table) -> pa.Table:
        chunks = split_batches(group.to_batches(), _CHUNK_BYTES)
        ngrams = [
            np.unique(_extract_ngrams(chunk["text"].to_pylist(), local_model.order))
            for chunk in chunks
        ]
        keys = _keys(np.concatenate(ngrams), local_model.order)
        return pa.table({"group": pa.repeat(group["group"][0], len(keys)), "key": keys})

    def score_group(group: pa.Table, entries: pa.Table) -> pa.Table:
        trees = {
            language: tree.extended(entries.filter(pc.equal(entries["lang"], language)))
            for language, tree in local_model.trees.items()
        }
        bits = _compute_code_lengths(
            replace(local_model, trees=trees), group.to_batches()
        )
        return pa.table({"digest": group["digest"], "bits": bits})

    def repartition_and_group(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_groups, "group").groupBy("group")

    total_bytes = docs_df.agg(F.sum(octet_length(to_utf8_bytes()))).first()[0] or 0
    num_groups = total_bytes // _GROUP_BYTES + 1
    docs_df = docs_df.withColumn("digest", unhex(sha2(to_utf8_bytes(), 256)))
    texts_df = drop_copies(docs_df.select("digest", to_utf8_bytes()), "digest")
    texts_df = materialize(
        texts_df.withColumn("group", expr(f"int(pmod(xxhash64(digest), {num_groups}))"))
    )
    keys_df = repartition_and_group(texts_df).applyInArrow(
        extract_lookup_keys, "group int, key long"
    )
    entries_df = lookup(keys_df, model.overflow, "key", must_match=True)
    cogrouped = repartition_and_group(texts_df).cogroup(
        repartition_and_group(materialize(entries_df))
    )
    lengths_df = materialize(
        cogrouped.applyInArrow(score_group, "digest binary, bits array<double>")
    )
    return lookup(docs_df, lengths_df, "digest")


def _keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the distinct n-gram and context keys a tree may look up to encode ``ngrams``."""
    keys = []
    for depth in range(order, -1, -1):
        sentinel_bit = 1 << 8 * (depth + 1)
        ngrams = np.unique(ngrams & (sentinel_bit - 1) | sentinel_bit)
        keys += [ngrams, ngrams >> 8]
    return np.unique(np.concatenate(keys))


def _extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Pack each byte of each text and its preceding ``order`` bytes into one integer."""
    windows = [
        np.ndarray(len(text), ">i8", _START_PADDING * 8 + text, 1, (1,))
        for text in texts
    ]
    return np.concatenate(windows, dtype=np.int64) & ((1 << 8 * (order + 1)) - 1)


def _search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


def _count_ngrams(train_df: DataFrame, order: int) -> DataFrame:
    """Count each n-gram (``seen``), with its context's ``total`` and distinct bytes (``kinds``)."""

    def count_max_order_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in iter_values(batch["lang"].unique()):
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], language))], _CHUNK_BYTES
                ):
                    ngrams = _extract_ngrams(chunk["text"].to_pylist(), order)
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    labels = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"lang": labels, "gram": ngrams, "seen": counts}
                    )

    sentinels_sql = (
        f"explode(transform(sequence(1, {order + 1}), size -> shiftleft(1L, 8 * size)))"
    )
    # Each window partition is one context, so it has at most 256 rows.
    context_window = Window.partitionBy("lang", shiftright("gram", 8))
    return (
        train_df.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), to_utf8_bytes())
        .mapInArrow(count_max_order_ngrams, "lang string, gram long, seen long")
        .groupBy("lang", "gram")
        .agg(*aliased_exprs(seen="sum(seen)"))
        .withColumn("mark", expr(sentinels_sql))
        .groupBy("lang", "mark", *aliased_exprs(gram="gram & (mark - 1) | mark"))
        .agg(*aliased_exprs(seen="sum(seen)"))
        .withColumns(
            {
                "total": F.sum("seen").over(context_window),
                "kinds": count("*").over(context_window),
            }
        )
        .withColumn("standing", expr("int(8 * log2(total))"))
    )


def _find_min_frequency_level(counts_df: DataFrame, max_entries: int) -> int:
    """Return the log-frequency cutoff (``standing``) at or above which contexts fit the trees."""
    histogram = counts_df.groupBy("standing").count().collect()
    remaining_capacity = max_entries
    for level, num_entries in sorted(histogram, reverse=True):
        remaining_capacity -= num_entries
        if remaining_capacity < 0:
            return level + 1
    return 0


def _compute_bit_costs(counts_df: DataFrame) -> DataFrame:
    """Compute the bit cost of each n-gram and the escape cost of its context."""
    lower_order_df = counts_df.selectExpr(
        "lang", "gram AS shorter", "seen AS seen_below", "total + kinds AS weight_below"
    )
    lower_sentinel_sql = "shiftright(mark, 8)"
    counts_df = counts_df.withColumn(
        "shorter", expr(f"gram & ({lower_sentinel_sql} - 1) | {lower_sentinel_sql}")
    )
    excluded_count_sql = "sum(seen_below) OVER (PARTITION BY lang, shiftright(gram, 8))"
    exclusion_factor_sql = f"IF(mark = 256, greatest(256 - kinds, 1), 1 - {excluded_count_sql} / weight_below)"
    return lookup(counts_df, lower_order_df, "lang", "shorter").selectExpr(
        "lang",
        "gram",
        "log2((total + kinds) / seen) AS gram_bits",
        f"log2((total + kinds) / kinds * {exclusion_factor_sql}) AS escape_bits",
        "standing",
    )


def _to_overflow_entries(costs_df: DataFrame) -> DataFrame:
    """Convert ``costs_df`` to the ``LanguageModel.overflow`` schema."""
    ngrams_df = costs_df.selectExpr(
        "lang", "gram AS key", "gram_bits AS bits", "false AS escape"
    )
    by_context = costs_df.groupBy("lang", *aliased_exprs(key="shiftright(gram, 8)"))
    return ngrams_df.unionByName(
        by_context.agg(*aliased_exprs(bits="min(escape_bits)", escape="true"))
    )
