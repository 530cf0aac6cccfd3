"""Register catalog views so that SQL users can query tables without knowing their paths.

Each view reads a table's directory. It copies no data, always reflects the current rows and column
types, and can be dropped without data loss. No views are registered for a lakehouse without
``namespaces``, or for tables that haven't been written yet.
"""

from collections.abc import Mapping

from claimsflow import schemas
from claimsflow.functions.expressions import quoted
from claimsflow.lakehouse import Lakehouse
from claimsflow.sources import storage
from claimsflow.sources.table import Table

# Silver dimension view name -> (entity name, schema).
_SILVER_DIMENSIONS = {
    "dim_patients_scd2": ("patients", schemas.PATIENT_HISTORY),
    "dim_prescribers": ("prescribers", schemas.PRESCRIBERS),
    "dim_pharmacies": ("pharmacies", schemas.PHARMACIES),
    "dim_plans": ("health_plans", schemas.HEALTH_PLANS),
    "dim_drugs": ("drugs", schemas.DRUGS),
    "drug_label_enrichment": ("drug_labels", schemas.LABELS),
}

# Silver claims view name -> (status filter, schema).
_SILVER_CLAIMS = {
    "fact_fills": ("clean", schemas.CLEAN_FILLS),
    "fact_fills_quarantine": ("quarantined", schemas.QUARANTINED_FILLS),
}


def register_silver_views(lake: Lakehouse) -> list[str]:
    """Register views for the silver claims and dimensions, and return their qualified names."""
    if not lake.namespaces:
        return []
    tables = {
        name: lake.table("silver", *table_spec)
        for name, table_spec in _SILVER_DIMENSIONS.items()
    }
    view_queries = _build_view_queries(tables)
    # Read from the table root, because a status partition doesn't exist until it receives rows.
    if lake.silver_fills.exists():
        for name, (status, table_schema) in _SILVER_CLAIMS.items():
            claims = Table(lake.spark, lake.silver_fills.path, table_schema)
            view_queries[name] = (
                f"{_build_select_sql(claims)} WHERE status = '{status}'"
            )
    return _create_views(lake, lake.namespaces.silver, view_queries)


def register_gold_views(lake: Lakehouse, tables: Mapping[str, Table]) -> list[str]:
    """Register views for the given gold tables, and return their qualified names."""
    return (
        _create_views(lake, lake.namespaces.gold, _build_view_queries(tables))
        if lake.namespaces
        else []
    )


def _build_view_queries(tables: Mapping[str, Table]) -> dict[str, str]:
    return {
        name: _build_select_sql(table)
        for name, table in tables.items()
        if table.exists()
    }


def _build_select_sql(table: Table) -> str:
    columns = ", ".join(map(quoted, table.schema.names)) if table.schema else "*"
    return f"SELECT {columns} FROM parquet.{quoted(storage.escape_glob(table.data_folder()))}"


def _create_views(
    lake: Lakehouse, namespace: str, view_queries: Mapping[str, str]
) -> list[str]:
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}")
    for name, query in view_queries.items():
        qualified_name = f"{quoted(namespace)}.{quoted(name)}"
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} WITH SCHEMA EVOLUTION AS {query}"
        )
    return [f"{namespace}.{name}" for name in view_queries]
