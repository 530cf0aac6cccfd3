"""Builders for synthetic test rows, files and DataFrames."""

import csv
import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsflow.schemas import FACT_FILLS, RAW_FILLS, SOURCE_TABLES
from claimsflow.session import create_small_df

DRUG_ROWS = [
    {
        "ndc": "statin",
        "drug_name": "Lowerin",
        "generic_name": "lowerin",
        "drug_class": "Statin",
        "is_opioid": False,
        "is_generic": True,
    },
    {
        "ndc": "opioid",
        "drug_name": "Numbol",
        "generic_name": "numbamine",
        "drug_class": "Opioid",
        "is_opioid": True,
        "is_generic": False,
    },
]

PRESCRIBER_ROWS = [{"prescriber_id": "DR1"}, {"prescriber_id": "DR2"}]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def make_raw_fills_df(spark: SparkSession, *claims: dict) -> DataFrame:
    return create_small_df(spark, claims, RAW_FILLS)


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def claim(fill_id: str, **fields: str | None) -> dict:
    """Build a raw claim from valid defaults, overridden by ``fields``."""
    defaults = {
        "fill_id": fill_id,
        "patient_id": "P1",
        "prescriber_id": "DR1",
        "pharmacy_id": "PH1",
        "plan_id": "PLAN1",
        "ndc": "statin",
        "fill_date": "2025-03-07",
        "days_supply": "30",
        "plan_paid_amount": "10.00",
        "_ingested_at": "2025-03-08T09:00:00",
    }
    return defaults | fields


def make_fact_df(spark: SparkSession, fills: Iterable[dict]) -> DataFrame:
    """Build a gold fact DataFrame. Rows default to paid statin fills; ``day`` sets the fill date."""
    defaults = {
        "day": "2025-03-07",
        "patient_id": "P1",
        "prescriber_id": "DR1",
        "pharmacy_id": "PH1",
        "ndc": "statin",
        "drug_class": "Statin",
        "days_supply": 30,
        "plan_paid_amount": Decimal(10),
    }
    rows = (
        {
            **defaults,
            "fill_id": f"F{n:06}",
            "fill_date_parsed": utc((defaults | fill)["day"]),
            **fill,
        }
        for n, fill in enumerate(fills)
    )
    return create_small_df(spark, rows, FACT_FILLS)


def make_message(
    message_id: int, enqueued_at: str = "2025-07-20T00:00:00", **fields: object
) -> dict:
    """Build a message whose event defaults to a valid approval, overridden by ``fields``."""
    event = {
        "event_id": f"E{message_id}",
        "event_type": "adjudication",
        "fill_id": "F1",
        "pharmacy_id": "PH1",
        "status": "APPROVED",
        "event_timestamp": "2025-07-19T12:00:00",
    }
    return {
        "message_id": message_id,
        "enqueued_at": utc(enqueued_at),
        "body": json.dumps(event | fields),
    }


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_sources(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SOURCE_TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def write_csv(
    path: Path, rows: Iterable[dict], schema: StructType, line_ending: str = "\r\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, schema.names, extrasaction="ignore", lineterminator=line_ending
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_drop(path: Path, modified_at: str, claims: Iterable[dict]) -> None:
    write_csv(path, claims, RAW_FILLS)
    mtime = utc(modified_at).timestamp()
    os.utime(path, (mtime, mtime))
