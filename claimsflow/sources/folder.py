"""A directory of source tables, each a Parquet file or directory named ``NAME.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimsflow.schemas import SOURCE_TABLES
from claimsflow.sources import storage
from claimsflow.sources.table import Table


@dataclass(frozen=True)
class SourceFolder:
    """Read-only access to the tables under ``path``, using their declared schemas where known."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Resolve the table's path. A name with a slash is a URI, absolute path or subpath."""
        if re.match(r"([A-Za-z][\w+.-]*:)?/", name):
            return name
        return f"{self.path}/{name}" if "/" in name else f"{self.path}/{name}.parquet"

    def table(self, name: str) -> Table:
        """Return a table handle for jobs that re-read it to get the latest data."""
        return Table(self.spark, self.location(name), SOURCE_TABLES.get(name))

    def has_table(self, name: str) -> bool:
        """Return whether the table exists. An empty directory counts as missing."""
        return self.table(name).exists()

    def columns(self, name: str) -> list[str]:
        """Return the table's column names."""
        return self.read(name).columns

    def read(self, name: str, key: str | None = None) -> DataFrame:
        """Read the full table. ``key`` is unused because Spark already parallelizes file reads."""
        return self.table(name).read()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing files, followed by any new ones.

        With ``files_per_batch``, files are processed in modification time order.
        """
        reader = self.spark.readStream.schema(SOURCE_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream only accepts a single file via a glob, which also works for directories.
        return reader.parquet(f"{storage.escape_glob(self.path)}/{{{name}.parquet}}")
