"""Run the claims jobs and queries from the command line."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimsflow.audits.reconcile import reconcile_layers
from claimsflow.catalog import QUERIES
from claimsflow.jobs import bootstrap, fills_load, gold, silver_fills, withdrawal
from claimsflow.jobs.master_load import MasterLoader
from claimsflow.lakehouse import Lakehouse, Namespaces
from claimsflow.publishing import MARTS, publish_mart
from claimsflow.serving import register_tables, slice_gold
from claimsflow.session import build_session
from claimsflow.sources.database import Database
from claimsflow.sources.folder import SourceFolder
from claimsflow.sources.landing import LandingFolder
from claimsflow.sources.paged_service import PaginationConfig
from claimsflow.streaming import claim_files, decisions, event_tables, rejections

_EVENT_JOBS = {
    "bronze": event_tables.land_events,
    "silver": event_tables.dedupe_events,
    "health": event_tables.watch_feed,
    "daily-rejects": rejections.track_pharmacy_days,
    "claim-status": decisions.track_claim_status,
}

_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}

_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that `list` shows",
    },
    "marts": {
        "choices": MARTS,
        "nargs": "+",
        "metavar": "MART",
        "help": "any of: %(choices)s",
    },
    "job": {"choices": _EVENT_JOBS},
    "statement": {
        "help": "Spark SQL over tables such as gold.fact_fills and silver.dim_drugs"
    },
    "drop": {"help": "the name of a delivery of claim files"},
    "--namespaces": {
        "nargs": 2,
        "metavar": ("SILVER", "GOLD"),
        "help": "to name the tables in",
    },
    "--factors": {
        "help": "Parquet table of ndc and factor, which opioid_daily_dose needs"
    },
    "--dose-limit": {
        "type": Decimal,
        "default": 90,
        "help": "the least daily dose that is high",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "help": "attributes to group by, such as plan.payer",
    },
    "--where": {
        "nargs": "+",
        "default": [],
        "help": "filters such as date.year=2024,2025",
    },
    "--line-ending": {
        "choices": _LINE_ENDINGS,
        "help": "of the files; keeps it within fields",
    },
    "--id-buckets": {
        "type": int,
        "help": "partitions per month for the claims that are written",
    },
    "--data": {"required": True, "help": "folder of source tables, each NAME.parquet"},
    "--lake": {"required": True, "help": "root folder of the lakehouse"},
    "--mergeable": {
        "action": "store_true",
        "help": "start keeping silver fills by month",
    },
    "--landing": {"required": True, "help": "folder where claim files are delivered"},
    "--config": {"required": True, "help": "the control table, as CSV"},
    "--databases": {
        "type": Path,
        "help": "TOML file: url and JDBC options of each connection",
    },
    "--max-records": {"type": int, "help": "most records to take from a paged service"},
    "--max-undated": {"type": int, "help": "most fills without a date that still pass"},
    "--measures": {
        "action": "store_true",
        "help": "also keep the monthly measures current",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsflow").setLevel(logging.INFO)
    return options.run(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimsflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    parser.set_defaults(mergeable=False, id_buckets=None, namespaces=None)
    silver_args = ("--lake", "--mergeable", "--id-buckets")
    landing_args = ("--landing", "--line-ending")
    source_args = ("--config", "--data", "--databases", "--max-records")
    add_command("list", _list_queries)
    add_command("query", _run_query, "query", "--data", "--output")
    add_command("bootstrap", _bootstrap, *silver_args, "--data", "--namespaces")
    add_command("load-entities", _load_entities, "--lake", *source_args, "--namespaces")
    add_command("load-fills", _load_fills, *silver_args, *landing_args)
    add_command("rebuild-silver", _rebuild_silver, *silver_args)
    add_command("release-quarantine", _release_quarantine, "--lake")
    add_command(
        "withdraw-drop", _withdraw_drop, "drop", "--lake", "--id-buckets", "--output"
    )
    add_command("build-gold", _build_gold, "--lake", "--namespaces")
    add_command("refresh-fact", _refresh_fact, "--lake")
    add_command("reconcile", _reconcile, "--lake", "--max-undated")
    add_command(
        "publish",
        _publish_marts,
        "marts",
        "--lake",
        "--namespaces",
        "--factors",
        "--dose-limit",
    )
    add_command("slice", _slice_measures, "--lake", "--by", "--where", "--output")
    add_command("sql", _run_sql, "statement", "--lake", "--namespaces", "--output")
    add_command("register", _register, "--lake", "--namespaces")
    add_command(
        "follow-drops",
        _stream_drops,
        "--lake",
        "--id-buckets",
        *landing_args,
        "--measures",
        "--every",
    )
    add_command("follow-events", _stream_events, "job", "--lake", "--data", "--every")
    return parser


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_lakehouse(
    options: argparse.Namespace, mergeable: bool | None = None
) -> Lakehouse:
    mergeable = options.mergeable if mergeable is None else mergeable
    lake = Lakehouse.open(_get_spark(), options.lake, mergeable)
    namespaces = options.namespaces and Namespaces(*options.namespaces)
    return replace(
        lake, id_buckets=options.id_buckets or lake.id_buckets, namespaces=namespaces
    )


def _register_lakehouse_tables(options: argparse.Namespace) -> list[str]:
    lake = _build_lakehouse(options)
    return register_tables(lake, lake.namespaces or Namespaces())


def _build_landing_folder(options: argparse.Namespace) -> LandingFolder:
    return LandingFolder(
        _get_spark(), options.landing, _LINE_ENDINGS.get(options.line_ending)
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(50, truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query against a folder of source tables."""
    _write_or_show(QUERIES[options.query](_get_spark(), options.data), options)


def _bootstrap(options: argparse.Namespace) -> None:
    """Build a new lakehouse from a folder that holds an export of every source."""
    bootstrap.build_lakehouse(
        _build_lakehouse(options), SourceFolder(_get_spark(), options.data)
    )


def _load_entities(options: argparse.Namespace) -> None:
    """Load every active entity in the control table, then build gold."""
    db_configs = (
        tomllib.loads(options.databases.read_text()) if options.databases else {}
    )
    connections = {
        name: Database(_get_spark(), settings.pop("url"), settings)
        for name, settings in db_configs.items()
    }
    folder = SourceFolder(_get_spark(), options.data)
    paging = PaginationConfig(max_records=options.max_records)
    loader = MasterLoader(_build_lakehouse(options), folder, connections, paging=paging)
    for result in loader.run(options.config):
        print(result)


def _load_fills(options: argparse.Namespace) -> None:
    """Load the claim files that are newer than the watermark."""
    lake = _build_lakehouse(options)
    print(
        fills_load.load_fills(
            lake, _build_landing_folder(options), lake.drugs, lake.prescribers
        )
    )


def _rebuild_silver(options: argparse.Namespace) -> None:
    """Rebuild the clean and quarantined fills from all of bronze."""
    lake = _build_lakehouse(options, mergeable=False)
    lake = replace(lake, mergeable=lake.mergeable or options.mergeable)
    tables = lake.bronze_fills, lake.drugs, lake.prescribers
    print(silver_fills.rebuild_silver(lake, *(table.read() for table in tables)))


def _release_quarantine(options: argparse.Namespace) -> None:
    """Move quarantined claims whose prescriber is now known into the clean table."""
    lake = _build_lakehouse(options)
    silver_fills.release_quarantine(lake, lake.prescribers.read())


def _withdraw_drop(options: argparse.Namespace) -> None:
    """Roll back a file drop in all three layers and restore the claim versions it replaced."""
    lake = _build_lakehouse(options)
    lookups = lake.drugs.read(), lake.prescribers.read()
    _write_or_show(withdrawal.withdraw_drop(lake, options.drop, *lookups), options)


def _build_gold(options: argparse.Namespace) -> None:
    """Rebuild the full star schema from silver."""
    gold.build_gold(_build_lakehouse(options))


def _refresh_fact(options: argparse.Namespace) -> None:
    """Overwrite only the months of the gold fact table that are out of sync with silver."""
    lake = _build_lakehouse(options)
    gold.refresh_fact(lake, lake.drugs.read())


def _reconcile(options: argparse.Namespace) -> int:
    """Reconcile the stored layers. Exit with status 1 if a check fails."""
    lake = _build_lakehouse(options)
    report = reconcile_layers(lake, lake.prescribers.read(), options.max_undated)
    report.show(truncate=False)
    return 0 if report.where("NOT passed").isEmpty() else 1


def _publish_marts(options: argparse.Namespace) -> None:
    """Build marts from the stored star schema and write them to gold."""
    mart_kwargs = {}
    if "opioid_daily_dose" in options.marts:
        if not options.factors:
            raise SystemExit("opioid_daily_dose needs --factors.")
        factors = _get_spark().read.parquet(options.factors)
        mart_kwargs["opioid_daily_dose"] = {
            "factors": factors,
            "dose_limit": options.dose_limit,
        }
    for name in options.marts:
        publish_mart(_build_lakehouse(options), name, **mart_kwargs.get(name, {}))


def _slice_measures(options: argparse.Namespace) -> None:
    """Aggregate the four measures from the star schema, with optional grouping and filters."""
    group_by = {attribute.replace(".", "_"): attribute for attribute in options.by}
    filter_pairs = (text.split("=", 1) for text in options.where)
    filters = {attribute: values.split(",") for attribute, values in filter_pairs}
    _write_or_show(slice_gold(_build_lakehouse(options), group_by, filters), options)


def _run_sql(options: argparse.Namespace) -> None:
    """Register the stored silver and gold tables, and run a SQL statement over them."""
    _register_lakehouse_tables(options)
    _write_or_show(_get_spark().sql(options.statement), options)


def _register(options: argparse.Namespace) -> None:
    """Register the stored silver and gold tables in the session catalog for other SQL tools."""
    print(*_register_lakehouse_tables(options), sep="\n")


def _stream_drops(options: argparse.Namespace) -> None:
    """Stream claim files into bronze and silver, including late-arriving files."""
    lake = _build_lakehouse(options, mergeable=True)
    claims = _build_landing_folder(options).stream()
    claim_files.load_fill_drops(
        lake, claims, lake.drugs, lake.prescribers, options.measures, options.every
    ).awaitTermination()


def _stream_events(options: argparse.Namespace) -> None:
    """Run a streaming job over the pos_messages table."""
    messages = SourceFolder(_get_spark(), options.data).stream("pos_messages")
    _EVENT_JOBS[options.job](
        _build_lakehouse(options), messages, every=options.every
    ).awaitTermination()
