"""Paths, schemas and partitioning of the bronze, silver, gold and control tables."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsflow import schemas
from claimsflow.functions.expressions import quoted
from claimsflow.schemas import BOOLEAN, INT, LONG, TEXT, text_schema, schema
from claimsflow.session import scratch_folder
from claimsflow.sources import storage
from claimsflow.sources.table import Table

# The raw fields that cleansing rewrites. A merge compares versions of a claim on their raw text.
RECEIVED_TEXT = text_schema(
    "drug_name",
    "fill_date",
    "days_supply",
    "quantity_dispensed",
    "refill_number",
    "is_refill",
    *schemas.MONEY_COLUMNS,
    "_ingested_at",
)

_MERGE_COLUMNS = schema(as_received=RECEIVED_TEXT, month_key=INT, id_bucket=INT)


@dataclass(frozen=True)
class Namespaces:
    """The catalog databases that expose the silver and gold tables to SQL users."""

    silver: str = "silver"
    gold: str = "gold"

    def __post_init__(self) -> None:
        if self.silver.lower() == self.gold.lower():
            raise ValueError(
                "Silver and gold each need a namespace, as both have a fact_fills."
            )


@dataclass(frozen=True)
class Lakehouse:
    """The tables under one root path, each stored at ``ROOT/LAYER/NAME``.

    ``mergeable`` selects the layout of silver fills. If false, every load rebuilds them from
    bronze. If true, they retain their raw text so that a load merges only its new files. They are
    then partitioned by month and into ``id_buckets`` by claim id, and a correction rewrites one
    such partition. The bucket count may change at any time; it applies to claims written afterwards.

    A ``temporary`` lakehouse creates its links as session-scoped views. If ``namespaces`` is set,
    builds also register the tables they write in the session catalog.
    """

    spark: SparkSession
    root: str
    mergeable: bool = False
    id_buckets: int = 4
    temporary: bool = False
    namespaces: Namespaces | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, mergeable: bool = False
    ) -> "Lakehouse":
        """Open the lakehouse at ``root`` in its existing layout, or use ``mergeable`` if new."""
        incremental = cls(spark, root, mergeable=True)
        full_refresh = cls(spark, root, mergeable=False)
        if incremental.silver_fills.exists():
            return incremental
        if mergeable and full_refresh.silver_fills.exists():
            raise ValueError(
                f"To make {root} mergeable, first rebuild its silver in that layout."
            )
        return incremental if mergeable else full_refresh

    @classmethod
    def scratch(cls, spark: SparkSession, mergeable: bool = False) -> "Lakehouse":
        """Create an empty temporary lakehouse in the session's shared folder."""
        return cls(spark, scratch_folder(spark, "lakehouse"), mergeable, temporary=True)

    def table(
        self,
        layer: str,
        name: str,
        table_schema: StructType | None = None,
        partition_by: tuple[str, ...] = (),
        rebalance: bool = False,
    ) -> Table:
        """Return a table in any layer. Names are validated, as a control table may supply them."""
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(f"{name!r} can't be the name of a table.")
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            table_schema,
            partition_by,
            rebalance,
        )

    def monthly_table(self, layer: str, name: str, table_schema: StructType) -> Table:
        """Return a table partitioned by an added ``month_key``, to allow per-month rewrites."""
        return self.table(
            layer, name, schema(table_schema, month_key=INT), ("month_key",), True
        )

    def link(self, name: str, location: str) -> DataFrame:
        """Register external Parquet data as a bronze view, and return it as a DataFrame.

        The data isn't copied, and can't be modified or deleted through the view.
        """
        if self.temporary:
            view_type = "TEMPORARY VIEW"
            view_name = quoted(f"{self.bronze_database}_{name}")
        else:
            view_type = "VIEW"
            view_name = f"{self.bronze_database}.{quoted(name)}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.bronze_database} LOCATION :folder",
                args={"folder": f"{self.root}/bronze"},
            )
        source = f"parquet.{quoted(storage.escape_glob(location))}"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {view_name} AS SELECT * FROM {source}"
        )
        return self.spark.table(view_name)

    def progress_folder(self, stream: str) -> str:
        """Return a stream's checkpoint location, which must stay with the tables it writes."""
        return f"{self.root}/progress/{stream}"

    @property
    def bronze_database(self) -> str:
        """The catalog database that holds the views created by ``link``."""
        return "bronze_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]

    @property
    def bronze_fills(self) -> Table:
        """Every line of every claim file as text, partitioned by load."""
        table_schema = schema(schemas.RAW_FILLS, schemas.FILE_ORIGIN, load_id=TEXT)
        return self.table("bronze", "fills_raw", table_schema, ("load_id",))

    @property
    def silver_fills(self) -> Table:
        """The parent table of ``clean_fills`` and ``quarantined_fills``.

        Writing both through their parent takes one pass over the claims and one commit.
        """
        if self.mergeable:
            table_schema = schema(
                schemas.QUARANTINED_FILLS, _MERGE_COLUMNS, status=TEXT
            )
            partition_by = ("status", "month_key", "id_bucket")
            return self.table(
                "silver", "fills_by_month", table_schema, partition_by, rebalance=True
            )
        table_schema = schema(schemas.QUARANTINED_FILLS, status=TEXT)
        return self.table("silver", "fills", table_schema, ("status",))

    @property
    def clean_fills(self) -> Table:
        """One typed row per claim with a known prescriber."""
        return self._silver_part("clean", schemas.CLEAN_FILLS)

    @property
    def quarantined_fills(self) -> Table:
        """One typed row per claim with a missing or unknown prescriber."""
        return self._silver_part("quarantined", schemas.QUARANTINED_FILLS)

    @property
    def drugs(self) -> Table:
        """The silver drug reference table, which supplies drug names and attributes to claims."""
        return self.table("silver", "drugs", schemas.DRUGS)

    @property
    def prescribers(self) -> Table:
        """The silver prescriber reference table, used to validate claims."""
        return self.table("silver", "prescribers", schemas.PRESCRIBERS)

    @property
    def fact_fills(self) -> Table:
        """The gold fact table, partitioned by fill month."""
        return self.monthly_table("gold", "fact_fills", schemas.FACT_FILLS)

    @property
    def watermarks(self) -> Table:
        """The latest file modification time loaded for each entity."""
        return self.table("control", "watermarks", schemas.WATERMARKS)

    @property
    def merge_basis(self) -> Table:
        """The last completed merge's reference data hash and ``measured`` flag. Empty if invalidated."""
        return self.table(
            "control", "merge_basis", schema(lookups=LONG, measured=BOOLEAN)
        )

    @property
    def run_log(self) -> Table:
        """One row per job run."""
        return self.table("control", "run_log", schemas.RUN_LOG)

    def _silver_part(self, status: str, table_schema: StructType) -> Table:
        parent = self.silver_fills
        if self.mergeable:
            table_schema = schema(table_schema, _MERGE_COLUMNS)
        path = f"{parent.path}/status={status}"
        return Table(
            self.spark, path, table_schema, parent.partition_by[1:], parent.rebalance
        )
