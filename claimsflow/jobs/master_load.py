"""Master load: load each active entity in the control table to silver, then build gold once."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from threading import Lock

from pyspark.sql import SparkSession

from claimsflow.jobs.dimensions import (
    LayerCounts,
    TableSource,
    refresh_dimension,
    refresh_linked_dimension,
)
from claimsflow.jobs.gold import SILVER_SOURCES, build_gold
from claimsflow.jobs.history import Scd2Table, snapshot_at, list_snapshot_times
from claimsflow.jobs.labels import load_labels
from claimsflow.jobs.naming import register_silver_views
from claimsflow.jobs.run_log import RunRecord, logged
from claimsflow.lakehouse import Lakehouse
from claimsflow.operators.history import ScdConfig
from claimsflow.plans.patients import PATIENT_SCD_CONFIG
from claimsflow.schemas import LABEL_PAGES, LABELS, LOAD_CONFIG
from claimsflow.session import run_concurrently
from claimsflow.sources.csv_files import read_csv
from claimsflow.sources.folder import SourceFolder
from claimsflow.sources.paged_service import WEB_SCHEMES, PagedService, PaginationConfig

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Entity:
    """An active row of the control table. ``route`` is ``<source_type>_<load_type>``."""

    name: str
    route: str
    connection: str | None
    table: str | None
    sink: str | None
    key: str | None

    @property
    def silver(self) -> str | None:
        """The silver table name. Star schema entities use ``name``, which other jobs depend on."""
        return self.name if self.name in SILVER_SOURCES.values() else self.sink


@dataclass(frozen=True)
class EntityLoadResult:
    """An entity's load status (``loaded`` or ``skipped``), with row counts if it was loaded."""

    entity_name: str
    route: str
    status: str
    bronze_rows: int | None = None
    silver_rows: int | None = None


def read_entities(spark: SparkSession, config_path: str) -> list[Entity]:
    """Read the active entities from a CSV control table."""
    active_df = read_csv(spark, [config_path], LOAD_CONFIG).where(
        r"is_active RLIKE r'\A *(1|(?i:true)) *\z'"
    )
    entities_df = active_df.selectExpr(
        "entity_name",
        "concat_ws('_', source_type, load_type)",
        "connection_name",
        "source_path_or_table",
        "sink_table",
        "primary_key",
    )
    return [Entity(*row) for row in entities_df.collect()]


@dataclass(frozen=True)
class MasterLoader:
    """Dispatches loads by route, so adding an entity requires only a control table row.

    URL sources are fetched directly. Other sources are read through their configured connection,
    falling back to ``folder``. A shortcut specifies either a table in ``folder`` or a path.
    ``tracked`` maps SCD Type 2 entities to their tracked columns.
    """

    lake: Lakehouse
    folder: SourceFolder
    connections: Mapping[str, TableSource] = field(default_factory=dict)
    tracked: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    paging: PaginationConfig = PaginationConfig()
    entities_at_once: int = 4

    def run(self, config_path: str) -> list[EntityLoadResult]:
        """Load all active entities, build gold if none failed, and log the run."""
        with logged(self.lake.run_log, RunRecord("master_load", "all")) as run_record:
            results = self.load_all(read_entities(self.lake.spark, config_path))
            register_silver_views(self.lake)
            build_gold(self.lake)
            run_record.rows_processed = sum(
                result.silver_rows or 0 for result in results
            )
        return results

    def load_all(self, entities: Sequence[Entity]) -> list[EntityLoadResult]:
        """Load entities concurrently. If one fails, the others still finish."""
        # Tables don't support concurrent writes, and two control rows may target the same table.
        table_locks = {
            name: Lock() for entity in entities for name in (entity.sink, entity.silver)
        }

        def load_with_locks(entity: Entity) -> EntityLoadResult:
            with ExitStack() as stack:
                for name, lock in table_locks.items():
                    if name in (entity.sink, entity.silver):
                        stack.enter_context(lock)
                return self.load(entity)

        tasks = [partial(load_with_locks, entity) for entity in entities]
        return run_concurrently(self.lake.spark, tasks, self.entities_at_once)

    def load(self, entity: Entity) -> EntityLoadResult:
        """Load one entity through bronze to silver, or skip it and log the reason."""
        handlers = {
            "sql_full": self._copy,
            "sql_scd2": self._track,
            "shortcut_shortcut": self._link,
            "api_api_paginated": self._page,
        }
        skip_reason = (
            self._obstacle(entity)
            if entity.route in handlers
            else "its route is unknown"
        )
        if skip_reason:
            log.warning("Skipped %s (%s): %s", entity.name, entity.route, skip_reason)
            return EntityLoadResult(entity.name, entity.route, "skipped")
        counts = handlers[entity.route](entity)
        return EntityLoadResult(
            entity.name, entity.route, "loaded", counts.bronze_rows, counts.silver_rows
        )

    def _source(self, entity: Entity) -> TableSource:
        if entity.route == "shortcut_shortcut":
            return self.folder
        if (entity.table or "").startswith(WEB_SCHEMES):
            return PagedService(self.lake.spark, self.paging)
        return self.connections.get(entity.connection, self.folder)

    def _obstacle(self, entity: Entity) -> str | None:
        source = self._source(entity)
        if not (entity.table and source.has_table(entity.table)):
            return f"there is no source table {entity.table}"
        columns = source.columns(entity.table)
        if entity.route == "api_api_paginated":
            columns = LABELS.names if set(LABEL_PAGES.names) <= set(columns) else []
        return None if entity.key in columns else f"there is no key column {entity.key}"

    def _copy(self, entity: Entity) -> LayerCounts:
        return refresh_dimension(
            self.lake,
            self._source(entity),
            entity.table,
            entity.key,
            entity.silver,
            entity.sink,
        )

    def _link(self, entity: Entity) -> LayerCounts:
        location = self.folder.location(entity.table)
        return refresh_linked_dimension(
            self.lake, location, entity.key, entity.silver, entity.sink
        )

    def _page(self, entity: Entity) -> LayerCounts:
        pages = self._source(entity).read(entity.table)
        return load_labels(
            self.lake, pages, self.paging, entity.silver, entity.key, entity.sink
        )

    def _track(self, entity: Entity) -> LayerCounts:
        """Load SCD Type 2 history from a snapshot archive or the current state of a live table."""
        source_df = self._source(entity).read(entity.table, entity.key)
        history = Scd2Table(
            self.lake, entity.silver, self._tracking(entity, source_df.columns)
        )
        time_col = history.tracking.time
        bronze = self.lake.table("bronze", entity.sink)
        if time_col in source_df.columns:
            latest_time = max(
                list_snapshot_times(source_df, time_col), default=datetime.now(UTC)
            )
            write_metrics = bronze.overwrite(
                snapshot_at(source_df, time_col, latest_time), replace_schema=True
            )
            history.merge_pending(source_df)
        else:
            write_metrics = bronze.overwrite(source_df, replace_schema=True)
            history.merge(bronze.read(), datetime.now(UTC))
        return LayerCounts(
            write_metrics["rows"],
            history.read().count() if history.table.exists() else 0,
        )

    def _tracking(self, entity: Entity, columns: list[str]) -> ScdConfig:
        """Build the SCD config. Defaults to plan and state if both exist, else all attributes."""
        default_cols = PATIENT_SCD_CONFIG.tracked
        if not set(default_cols) <= set(columns):
            default_cols = tuple(
                c for c in columns if c not in (entity.key, PATIENT_SCD_CONFIG.time)
            )
        return ScdConfig(entity.key, self.tracked.get(entity.name, default_cols))
