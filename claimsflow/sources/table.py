"""Path-based Parquet tables with append, overwrite and partition overwrite support."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from claimsflow import schemas
from claimsflow.functions.expressions import aliased_exprs
from claimsflow.session import checkpoint, run_concurrently, setting, create_small_df
from claimsflow.sources import storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VISIBLE_FILES_GLOB = "[!_.]*"

# Synthetic partition used to overwrite an unpartitioned table.
_WHOLE_COLUMN, _WHOLE_VALUE = "table_rows", "all"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_CODEC_CONF = "spark.sql.parquet.compression.codec"

# Minimum total rows and average rows per file for a partition to be written without a shuffle. The
# number of such partitions is capped, as each needs memory for an open file writer in every task.
_BULK_ROWS = 10_000
_BULK_FILE_ROWS = 1_000
_BULK_PARTITIONS = 64


class SchemaChangeError(ValueError):
    """Raised when a write would change the table's columns or types without opting in."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Supports one writer at a time.

    Rewrites use dynamic partition overwrite: Spark stages the new files and swaps them in once
    every task has succeeded. A table can therefore be overwritten from its own data, and a failed
    write leaves it unchanged. Unpartitioned tables use one synthetic partition for this purpose.

    ``rebalance`` shuffles rows by partition before a write, splitting large partitions. Use it
    where every task would otherwise write a small file to every partition.

    Every write returns observed metrics: the total count as ``rows``, plus a count for each named
    SQL predicate in ``tally``.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False

    def exists(self) -> bool:
        """Return whether the path contains a committed write or is a single Parquet file."""
        pattern = f"{storage.escape_glob(self.path)}/{_VISIBLE_FILES_GLOB}"
        return storage.glob_exists(self.spark, pattern) or storage.is_file(
            self.spark, self.path
        )

    def read(self) -> DataFrame:
        """Read the table. An empty directory left by a failed write counts as missing."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._scan()

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with the declared schema if it is missing."""
        return (
            self._scan()
            if self.exists()
            else create_small_df(self.spark, [], self.schema)
        )

    def stored_schema(self) -> StructType:
        """Infer the schema from the files alone. Partition columns are typed as strings."""
        file_schema = replace(self, schema=None).read().drop(*self.partition_by).schema
        return schemas.schema(file_schema, schemas.text_schema(*self.partition_by))

    def read_as_stored(self) -> DataFrame:
        """Read the table using its ``stored_schema``."""
        return replace(self, schema=self.stored_schema()).read()

    def data_folder(self) -> str:
        """Return the path to pass to a Parquet reader."""
        partition_dir = f"{self.path}/{_WHOLE_COLUMN}={_WHOLE_VALUE}"
        return (
            partition_dir
            if not self.partition_by and storage.exists(self.spark, partition_dir)
            else self.path
        )

    def partition_name(self, struct_col: str | None = None) -> str:
        """Return SQL for the partition name of a row or ``struct_col``, e.g. ``month_key=202503``."""
        prefix = f"{struct_col}." if struct_col else ""
        segments = (
            f"'{column}=' || coalesce(nullif(string({prefix}{column}), ''), '{_NULL_PARTITION}')"
            for column in self.partition_by
        )
        name_sql = f"concat_ws('/', {', '.join(segments)})"
        return f"IF({struct_col} IS NULL, NULL, {name_sql})" if struct_col else name_sql

    def partitions(self, filters: Mapping[str, Collection[int | str]]) -> list[str]:
        """List the existing partitions that match ``filters``, a map of column to allowed values."""
        patterns = {
            column: "{" + ",".join(map(str, filters[column])) + "}"
            for column in filters
        }
        segments = [
            f"{column}={patterns.get(column, '*')}" for column in self.partition_by
        ]
        paths = storage.glob(
            self.spark, "/".join([storage.escape_glob(self.path), *segments])
        )
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

    def in_partitions(self, names: Collection[str]) -> Column:
        """Return a predicate matching rows in the named partitions. Supports partition pruning."""
        return expr(self.partition_name()).isin(list(names))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns for writing, if ``rebalance`` is set."""
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    @contextmanager
    def bulk_write(self, df: DataFrame) -> Iterator[tuple["Table", DataFrame]]:
        """Yield this table and ``df``, set up to minimize shuffling for writes within the block.

        The largest partitions are written without a shuffle, and only the rest are rebalanced.
        ``df`` is evaluated up to three times, so it must be deterministic.
        """
        unshuffled_table = replace(self, rebalance=False)
        large_partitions = self._bulk_partitions(df) if self.rebalance else []
        if not large_partitions:
            yield unshuffled_table, self.clustered(df)
            return
        is_large = self.in_partitions(large_partitions)
        # Allow one extra writer, as a task falls back to sorting as soon as it reaches the limit.
        with setting(df.sparkSession, _MAX_WRITERS_CONF, str(_BULK_PARTITIONS + 1)):
            yield unshuffled_table, df.where(is_large).union(
                self.clustered(df.where(~is_large))
            )

    def append(self, df: DataFrame) -> dict[str, int]:
        """Append ``df``, creating the table if it is missing."""
        if self.schema:
            self._require_schema(df, self.schema)
        elif self.exists():
            self._require_schema(df, self.stored_schema())
        return self._write(df, "append", self.data_folder(), {})

    def overwrite(
        self,
        df: DataFrame,
        replace_schema: bool = False,
        tally: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Overwrite the table. Schema changes are rejected unless ``replace_schema`` is set."""
        if not replace_schema and self.exists():
            existing_schema = self.stored_schema()
            self._require_schema(df, existing_schema)
            df = df.select(existing_schema.names)
        if not self.partition_by:
            return self._overwrite_whole(df, tally)
        metrics = self.replace_partitions(df, {}, tally)
        if not self.exists():
            segments = [f"{column}={_NULL_PARTITION}" for column in self.partition_by]
            self._write_no_rows(df, "/".join([self.path, *segments]))
        return metrics

    def replace_partitions(
        self,
        df: DataFrame,
        filters: Mapping[str, Collection[int | str]],
        tally: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Overwrite the partitions matching ``filters`` with ``df``."""
        return self.replace_named(df, self.partitions(filters), tally)

    def replace_named(
        self,
        df: DataFrame,
        names: Collection[str],
        tally: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``names``."""
        aggregates = {
            name: f"count_if({condition})" for name, condition in (tally or {}).items()
        }
        aggregates["_filled"] = f"collect_set({self.partition_name()})"
        metrics = self._write(df, "overwrite", self.path, aggregates)
        # Dynamic partition overwrite skips partitions that receive no rows.
        written_partitions = set(metrics.pop("_filled"))
        stale_paths = (
            f"{self.path}/{name}"
            for name in names
            if unquote(name) not in written_partitions
        )
        run_concurrently(
            self.spark, [partial(self._write_no_rows, df, path) for path in stale_paths]
        )
        return metrics

    def _overwrite_whole(
        self, df: DataFrame, tally: Mapping[str, str] | None
    ) -> dict[str, int]:
        if self.data_folder() == self.path and self.exists():
            # These files were appended or written externally, so dynamic overwrite would miss them.
            df = checkpoint(df)
            empty_df = self.spark.range(0).withColumn(_WHOLE_COLUMN, lit(_WHOLE_VALUE))
            truncate_writer = empty_df.write.option("partitionOverwriteMode", "static")
            truncate_writer.parquet(
                self.path, mode="overwrite", partitionBy=_WHOLE_COLUMN
            )
        partitioned_table = replace(self, partition_by=(_WHOLE_COLUMN,))
        df = df.withColumn(_WHOLE_COLUMN, lit(_WHOLE_VALUE))
        return partitioned_table.replace_named(
            df, [f"{_WHOLE_COLUMN}={_WHOLE_VALUE}"], tally
        )

    def _bulk_partitions(self, df: DataFrame) -> list[str]:
        rows_per_file = df.groupBy(*self.partition_by, spark_partition_id()).count()
        sizes_df = rows_per_file.groupBy(expr(self.partition_name()).alias("name")).agg(
            *aliased_exprs(size="sum(count)", file_size="avg(count)")
        )
        large_df = sizes_df.where(
            f"size >= {_BULK_ROWS} AND file_size >= {_BULK_FILE_ROWS}"
        )
        return [
            row.name
            for row in large_df.orderBy(desc("size"), "name").take(_BULK_PARTITIONS)
        ]

    def _scan(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(storage.escape_glob(self.data_folder()))

    def _write(
        self, df: DataFrame, mode: str, path: str, aggregates: Mapping[str, str]
    ) -> dict:
        _prefer_unsorted_writes(df.sparkSession)
        df = self.clustered(df)
        # Observe metrics in the write stage, where retried tasks aren't double-counted.
        observation = Observation()
        (
            df.observe(observation, *aliased_exprs(rows="count(*)", **aggregates))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", self.spark.conf.get(_CODEC_CONF, "zstd"))
            .partitionBy(*self.partition_by)
            .parquet(path)
        )
        return observation.get

    def _write_no_rows(self, template_df: DataFrame, path: str) -> None:
        template_df.drop(*self.partition_by).limit(0).write.mode("overwrite").parquet(
            path
        )

    def _require_schema(self, df: DataFrame, expected_schema: StructType) -> None:
        expected = self._column_types(expected_schema)
        actual = self._column_types(df.schema)
        mismatches = [
            f"{name} is {expected.get(name, 'absent')}, not {actual.get(name, 'absent')}"
            for name in expected | actual
            if expected.get(name) != actual.get(name)
        ]
        if mismatches:
            raise SchemaChangeError(f"In {self.path}, {'; '.join(mismatches)}.")

    def _column_types(self, schema: StructType) -> dict[str, str]:
        data_fields = (field for field in schema if field.name not in self.partition_by)
        return {field.name: field.dataType.simpleString() for field in data_fields}


def _prefer_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output file writers unless already configured.

    By default a task sorts all its rows, and may spill, even when writing a single partition.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_WRITERS_CONF, "4")
