"""Idempotent micro-batch sinks: replaying a batch produces the same table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from claimsflow.functions.dates import month_key
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.dedupe import first_per_key
from claimsflow.operators.joins import anti_join
from claimsflow.schemas import BOOLEAN, LONG, schema
from claimsflow.session import checkpoint_with_metrics, create_small_df
from claimsflow.sources import storage
from claimsflow.sources.landing import UNLIMITED_FILE_AGE
from claimsflow.sources.rewrite import upsert
from claimsflow.sources.table import Table


@dataclass(frozen=True)
class _Sink(ABC):
    """Base class defining a sink's lakehouse location and the schema exposed to readers."""

    layer: str
    name: str
    columns: StructType

    @abstractmethod
    def table(self, lake: Lakehouse) -> Table:
        """Return the underlying table, including internal columns."""

    @abstractmethod
    def read(self, lake: Lakehouse) -> DataFrame:
        """Read the current contents of the sink."""


@dataclass(frozen=True)
class AppendSink(_Sink):
    """An append-only table. Each batch writes its own directory, which is overwritten on replay.

    Every ``batches_per_span`` batches share a ``span`` partition. When the next span begins, the
    previous one is compacted into a few large files.
    """

    batches_per_span: int = 100

    def table(self, lake: Lakehouse) -> Table:
        return lake.table(self.layer, self.name, partition_by=("span",), rebalance=True)

    def read(self, lake: Lakehouse) -> DataFrame:
        return _read_parquet_recursive(lake.spark, self.table(lake).path, self.columns)

    def stream(self, lake: Lakehouse) -> DataFrame:
        """Stream the table with at-least-once delivery. Rows in rewritten files are read again."""
        reader = lake.spark.readStream.schema(self.columns).options(
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        return reader.parquet(f"{storage.escape_glob(self.table(lake).path)}/span=*")

    def add(self, lake: Lakehouse, df: DataFrame, batch_id: int) -> None:
        """Append a batch without reading or listing spans that are already compacted."""
        table = self.table(lake)
        span, offset = divmod(batch_id, self.batches_per_span)
        batch_dir = f"{table.path}/span={span}/batch-{batch_id}"
        df.selectExpr(*self.columns.names).write.parquet(batch_dir, mode="overwrite")
        if span and not offset:
            previous_span_df = _read_parquet_recursive(
                lake.spark, f"{table.path}/span={span - 1}", self.columns
            )
            table.replace_named(previous_span_df.withColumn("span", lit(span - 1)), ())


@dataclass(frozen=True)
class UpsertSink(_Sink):
    """A merge-on-read table with one row per ``key``, partitioned by the month of ``dated_by``.

    Updating a Parquet row means finding it and rewriting its partition, which is too expensive for
    every batch. Instead, each batch writes its changes to ``NAME_changes``, overwriting those of
    the oldest batch. The first batch, and every ``batches_per_upsert``-th batch after it, upserts
    this change log into the table. ``read`` merges the log with the table, so it is always current.
    """

    key: str
    dated_by: str
    batches_per_upsert: int = 100

    def table(self, lake: Lakehouse) -> Table:
        return lake.monthly_table(self.layer, self.name, self.columns)

    def read(self, lake: Lakehouse) -> DataFrame:
        changes = self._latest_changes(lake)
        existing_df = self.table(lake).read_or_empty().selectExpr(*self.columns.names)
        unchanged_df = anti_join(
            existing_df, changes.select(self.key), match_nulls=True
        )
        return unchanged_df.union(
            changes.where("NOT is_deleted").selectExpr(*self.columns.names)
        )

    def upsert(
        self, lake: Lakehouse, df: DataFrame, batch_id: int, delete_if: str = "false"
    ) -> None:
        """Upsert ``df``; rows matching ``delete_if`` are deleted instead."""
        slot = batch_id % self.batches_per_upsert
        changes = df.selectExpr(
            *self.columns.names,
            f"{batch_id}L AS batch_id",
            f"{delete_if} AS is_deleted",
        )
        changes.write.parquet(
            f"{self._changes_folder(lake)}/slot-{slot}", mode="overwrite"
        )
        if slot == 0:
            latest_changes = self._latest_changes(lake).withColumn(
                "month_key", month_key(self.dated_by)
            )
            upsert(self.table(lake), latest_changes, self.key, delete_if="is_deleted")

    def _changes_folder(self, lake: Lakehouse) -> str:
        return f"{self.table(lake).path}_changes"

    def _latest_changes(self, lake: Lakehouse) -> DataFrame:
        change_schema = schema(self.columns, batch_id=LONG, is_deleted=BOOLEAN)
        changes = _read_parquet_recursive(
            lake.spark, self._changes_folder(lake), change_schema
        )
        return first_per_key(changes, [self.key], ["batch_id DESC"])


@dataclass(frozen=True)
class RunningTotalsSink(_Sink):
    """Running totals per ``keys``, partitioned by month. Late-arriving rows are always counted.

    ``combine`` maps each metric to the SQL aggregate that merges its stored and batch values, and
    ``derive`` defines metrics computed from the merged values. Each row records the last batch
    applied to it, which prevents double counting if a failure left only some partitions written.
    ``workings`` are intermediate columns hidden from readers, and ``visible`` is the SQL predicate
    that filters rows on read.
    """

    keys: Sequence[str]
    combine: Mapping[str, str]
    derive: Mapping[str, str] = field(default_factory=dict)
    workings: StructType = field(default_factory=StructType)
    visible: str = "true"

    def table(self, lake: Lakehouse) -> Table:
        table_schema = schema(self.columns, self.workings, last_batch=LONG)
        return lake.monthly_table(self.layer, self.name, table_schema)

    def read(self, lake: Lakehouse) -> DataFrame:
        return (
            self.table(lake)
            .read_or_empty()
            .where(self.visible)
            .selectExpr(*self.columns.names)
        )

    def add(self, lake: Lakehouse, totals: DataFrame, batch_id: int) -> None:
        """Merge in a batch's totals, which must include the ``month_key`` for their keys."""
        table = self.table(lake)
        totals, metrics = checkpoint_with_metrics(
            totals, months="collect_set(month_key)"
        )
        if not metrics["months"]:
            return
        totals = totals.withColumn("last_batch", expr(f"{batch_id}L"))
        if table.exists():
            existing_df = (
                table.read()
                .where(col("month_key").isin(metrics["months"]))
                .drop(*self.derive)
            )
            applied_keys = existing_df.where(f"last_batch >= {batch_id}").select(
                *self.keys
            )
            totals = (
                existing_df.unionByName(
                    anti_join(totals, applied_keys, match_nulls=True)
                )
                .groupBy(*self.keys, "month_key")
                .agg(*aliased_exprs(**self.combine, last_batch="max(last_batch)"))
            )
        table.replace_named(totals.select("*", *aliased_exprs(**self.derive)), ())

    def reset(self, lake: Lakehouse, totals: DataFrame, batch_id: int) -> None:
        """Overwrite the table with the cumulative ``totals`` up to and including ``batch_id``."""
        output_df = totals.select(
            "*", *aliased_exprs(**self.derive, last_batch=f"{batch_id}L")
        )
        self.table(lake).overwrite(output_df, replace_schema=True)


def _read_parquet_recursive(
    spark: SparkSession, path: str, read_schema: StructType
) -> DataFrame:
    if not storage.exists(spark, path):
        return create_small_df(spark, [], read_schema)
    return spark.read.schema(read_schema).parquet(
        storage.escape_glob(path), recursiveFileLookup=True
    )
