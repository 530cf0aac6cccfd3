"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the source directory, which also
contains the quality labels and the benchmark. All stages but the last preserve their input
columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from claimsflow.llm.corpus import AliasedFrame
from claimsflow.llm.decontamination import drop_contaminated
from claimsflow.llm.line_dedup import remove_shared_lines
from claimsflow.llm.packing import pack_documents
from claimsflow.llm.quality import score_quality
from claimsflow.llm.queries import (
    build_quality_model,
    with_checksums,
    load_word_vocabulary,
)
from claimsflow.llm.simhash import drop_near_duplicates
from claimsflow.session import scratch_folder
from claimsflow.sources.folder import SourceFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Each row is scored on its text alone, with null text treated as empty. All rows are kept unless
    the labels include both classes.
    """
    aliased = AliasedFrame(docs, "text")
    scored_df = score_quality(aliased.rows, build_quality_model(spark, sf_dir))
    return aliased.restore(scored_df.where("predicted = 1"))


def delete_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that align with an earlier document, and update ``n_chars``.

    A document is dropped if only whitespace remains. Documents with no lines removed are kept
    unchanged, even if their text is null or empty. Duplicate rows do not match against each other.
    """
    has_n_chars = "n_chars" in docs.columns
    aliased = AliasedFrame(docs, "doc_id", "text", *["n_chars"] * has_n_chars)
    deduped_df = remove_shared_lines(aliased.rows).where(
        r"size(removed) = 0 OR kept_text RLIKE '\\S'"
    )
    if has_n_chars:
        length = F.length("kept_text").cast(aliased.rows.schema["n_chars"].dataType)
        is_changed = size("removed") > 0
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return aliased.restore(deduped_df.withColumn("text", col("kept_text")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash matches.

    Duplicate rows are kept once, null ids sort last, and null and blank texts form one component.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Each row is checked on its text alone. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, SourceFolder(spark, sf_dir).read("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its ``ids``.

    Every row is packed. Null or empty text produces only the end-of-document token.
    """
    return with_checksums(
        pack_documents(docs, load_word_vocabulary(), sequence_length=2048)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_shared_lines),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    output_dir = scratch_folder(spark, "corpus")
    docs = SourceFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
