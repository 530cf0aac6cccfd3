"""The landing directory, where claim files are delivered."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsflow.functions.dates import instant
from claimsflow.schemas import FILE_ORIGIN, RAW_FILLS
from claimsflow.sources import storage
from claimsflow.sources.csv_files import csv_read_options, read_csv

# File streams ignore files much older than the newest one seen, which would skip late drops.
UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class LandingFolder:
    """A directory of file drops, each a single ``NAME.csv`` or a directory ``NAME`` of CSV files.

    With ``accept_gzip``, ``NAME.csv.gz`` files are also included. Each CSV file is read by a single
    task anyway, so compression doesn't reduce parallelism.
    """

    spark: SparkSession
    path: str
    line_ending: str | None = None
    accept_gzip: bool = False

    def listing(self, modified_after: datetime | None = None) -> DataFrame:
        """List each file's ``drop_name``, ``modified_at`` and ``source_file`` without opening it."""
        reader = self.spark.read.format("binaryFile").options(**self._csv_files())
        files = self._with_origin(reader.load(storage.escape_glob(self.path)))
        if modified_after is not None:
            files = files.where(col("modified_at") > instant(modified_after))
        return files.select(FILE_ORIGIN.names)

    def read(self, source_files: Iterable[str]) -> DataFrame:
        """Read claims from the listed files as string columns, adding source file metadata."""
        paths = [unquote(file) for file in source_files]
        return self._with_origin(
            read_csv(self.spark, paths, RAW_FILLS, self.line_ending)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream claims, reading each file once on arrival regardless of its modification time."""
        options = csv_read_options(self.line_ending) | self._csv_files()
        reader = self.spark.readStream.schema(RAW_FILLS).options(
            **options, maxFileAge=UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._with_origin(reader.csv(storage.escape_glob(self.path)))

    def _csv_files(self) -> dict[str, str]:
        pattern = "*.{csv,csv.gz}" if self.accept_gzip else "*.csv"
        return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}

    def _with_origin(self, df: DataFrame) -> DataFrame:
        # File paths are URIs. Escape plus signs so ``url_decode`` doesn't turn them into spaces.
        segments_sql = (
            "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/+')"
        )
        extension_regex = r"\.csv(\.gz)?\z" if self.accept_gzip else r"\.csv\z"
        return df.selectExpr(
            "*",
            f"regexp_replace({segments_sql}[{self._depth()}], r'{extension_regex}', '') AS drop_name",
            "_metadata.file_modification_time AS modified_at",
            "_metadata.file_path AS source_file",
        )

    def _depth(self) -> int:
        matches = storage.glob(self.spark, storage.escape_glob(self.path))
        if not matches:
            raise FileNotFoundError(f"There is no landing folder at {self.path}.")
        return len([segment for segment in matches[0].split("/") if segment])
