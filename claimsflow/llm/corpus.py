"""Shared helpers for keying documents, materializing results and joining them to the input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from claimsflow.operators.joins import lookup
from claimsflow.session import checkpoint, setting

# Composite key that identifies and sorts documents: the id (nulls last) and a hash of the text.
DOC_KEY = ("doc_rank", "digest")
DOC_KEY_FIELDS = "doc_rank long, digest long"

_MAX_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class AliasedFrame:
    """An input DataFrame with all but its ``required_columns`` aliased to avoid name collisions."""

    def __init__(self, df: DataFrame, *required_columns: str):
        _limit_arrow_batch_size(df.sparkSession)
        columns = df.columns
        if missing := [name for name in required_columns if name not in columns]:
            raise ValueError(f"The input has no column {', '.join(missing)}.")
        aliases = [f"_{index}" for index in range(len(columns))]
        for name in required_columns:
            aliases[columns.index(name)] = name
        self._outer_names = dict(zip(aliases, columns))
        self.rows = df.toDF(*aliases)

    def restore(self, df: DataFrame, **result_exprs: Column | str) -> DataFrame:
        """Restore the original columns and append ``result_exprs`` (Columns or SQL strings)."""
        original_columns = [
            col(alias).alias(original_name)
            for alias, original_name in self._outer_names.items()
            if original_name.lower() not in result_exprs
        ]
        result_columns = [
            (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
            for name, expr in result_exprs.items()
        ]
        return df.select(*original_columns, *result_columns)


class Corpus(AliasedFrame):
    """Documents whose ``rows`` have ``doc_id``, ``text`` and the ``DOC_KEY`` columns."""

    def __init__(self, docs: DataFrame):
        super().__init__(docs, "doc_id", "text")
        rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
        self.rows = self.rows.withColumns(
            {"doc_rank": rank, "digest": xxhash64("text")}
        )

    def joined(self, results: DataFrame) -> DataFrame:
        """Left join ``rows`` to ``results``, which must have at most one row per ``DOC_KEY``."""
        return lookup(self.rows, results, *DOC_KEY)


def to_utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and clean up its upstream shuffle files.

    Without the cleanup, those files remain until garbage collection, and the disks must hold the
    shuffle output of all of an operator's steps at once.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint(df.select("*"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default to 8 MB Arrow batches, as the JVM and Python hold several off-heap copies of each."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
