"""Queries that run each corpus operator with production settings on a source folder's full tables.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Long outputs are
replaced with digests so that results are cheap to store and compare.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast

from claimsflow.llm.corpus import materialize
from claimsflow.llm.decontamination import find_benchmark_overlap
from claimsflow.llm.embedding_dedup import group_similar_vectors
from claimsflow.llm.language_id import identify_language, train_language_model
from claimsflow.llm.line_dedup import remove_shared_lines
from claimsflow.llm.packing import pack_documents
from claimsflow.llm.quality import QualityModel, score_quality, train_quality_model
from claimsflow.llm.secret_scan import KINDS, PATTERNS, find_secrets
from claimsflow.llm.simhash import group_near_duplicates
from claimsflow.llm.substring_dedup import remove_repeated_windows
from claimsflow.llm.suffix_dedup import remove_repeated_bytes
from claimsflow.llm.tokens import Vocabulary
from claimsflow.operators.joins import lookup
from claimsflow.sources.folder import SourceFolder

# Hold a third of the documents out of training for model evaluation.
_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"
_MAX_BROADCAST_LABELS = 2_000_000
_REMOVED_LENGTH_EXPR = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def build_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set.

    Documents with conflicting labels are excluded. Labels are much smaller than texts, so they are
    broadcast when they fit in memory. Otherwise, both sides of the join are shuffled.
    """
    source = SourceFolder(spark, sf_dir)
    labels = materialize(
        source.read("labels")
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    if labels.count() <= _MAX_BROADCAST_LABELS:
        labels = broadcast(labels)
    texts = (
        source.read("documents").select("doc_id", "text").where(f"NOT ({_IS_HELD_OUT})")
    )
    return train_quality_model(lookup(texts, labels, "doc_id", must_match=True))


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the sequence packing vocabulary from ``folder``, defaulting to ``TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=1, by_word=True)


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    scored = score_quality(
        _read_documents(spark, sf_dir), build_quality_model(spark, sf_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, sf_dir), shingle_words=4, radius=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line blocks removed as duplicates of earlier documents, and the remaining text."""
    return remove_shared_lines(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_lines",
        f"{_REMOVED_LENGTH_EXPR} AS n_removed",
        _format_spans_sql("removed"),
        "kept_text",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed per document in 50-word windows found in an earlier document."""
    normalized_text = r"trim(regexp_replace(kept_text, '\\s{2,}|[\\t-\\r]', ' '))"
    return remove_repeated_windows(
        _read_documents(spark, sf_dir), window=50
    ).selectExpr(
        "doc_id",
        "n_words",
        f"{_REMOVED_LENGTH_EXPR} AS n_removed",
        f"sha2({normalized_text}, 256) AS kept_sha256",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes removed per document in 100-byte substrings that also occur earlier."""
    return remove_repeated_bytes(
        _read_documents(spark, sf_dir), min_length=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{_REMOVED_LENGTH_EXPR} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity 0.95 and its component's smallest id."""
    vectors = SourceFolder(spark, sf_dir).read("embeddings")
    return group_similar_vectors(vectors, threshold=0.95).selectExpr(
        "vec_id", "n_links", "bigint(component_id) AS component_id", "kept"
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches.

    A pattern's span covers the full match, so an assignment's span includes the keyword.
    """

    def format_secrets_sql(secrets_expr: str) -> str:
        rank = f"array_position(array{KINDS}, s.kind) AS rank"
        span = f"struct(s.match_start AS start, {rank}, s.end AS end, s.kind AS kind)"
        spans = f"sort_array(transform({secrets_expr}, s -> {span}))"
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = format_secrets_sql("filter(secrets, s -> s.kind != 'literal')")
    return find_secrets(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{k}'))) AS n_{k}"
            for k in PATTERNS
        ),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_secrets_sql('secrets')} AS spans",
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece within packed sequences of 2,048 tokens."""
    pieces = pack_documents(
        _read_documents(spark, sf_dir), load_word_vocabulary(), sequence_length=2048
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Project packed pieces to the output schema, adding a CRC-32 of each piece's token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    documents = _read_documents(spark, sf_dir)
    model = train_language_model(documents.where(f"NOT ({_IS_HELD_OUT})"))
    return identify_language(documents, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the best coverage."""
    benchmark = SourceFolder(spark, sf_dir).read("benchmark")
    return find_benchmark_overlap(_read_documents(spark, sf_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        "array_size(tiles) AS n_tiles",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SourceFolder(spark, sf_dir).read("documents")


def _format_spans_sql(column: str) -> str:
    return f"array_join(transform({column}, s -> concat(s.start, ':', s.end)), ',') AS {column}"
