"""Command-line interface: ``python -m meterhouse <command> <warehouse folder> ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from meterhouse.analytics.ad_hoc import star_ad_hoc_sql
from meterhouse.catalog import PACKAGES, reports
from meterhouse.functions.clock import Period, current_run_time
from meterhouse.model import DERIVED_TABLES, HOLIDAY_LIST, STAR_TABLES, ZONES, to_ddl
from meterhouse.operators.policy import LENIENT, STRICT, LoadPolicy
from meterhouse.plans import (
    corrections,
    dimensions,
    end_to_end,
    facts,
    maintenance,
    marts,
    merging,
    setup,
    staging,
)
from meterhouse.quality.after_load import file_outcomes, load_summary, table_counts
from meterhouse.quality.constraints import IntegrityError
from meterhouse.session import build_session
from meterhouse.sources.warehouse import ConcurrentWriteError, Warehouse
from meterhouse.sources.zone_list import STARTER, read_zone_list
from meterhouse.streaming import loads, summaries

POLICIES = {"strict": STRICT, "lenient": LENIENT}

STREAMS = {
    "stage-files": loads.stage_arriving_files,
    "load-files": loads.load_arriving_files,
    "load-rows": loads.load_arriving_rows,
    "distinct-trips": loads.keep_distinct_trips,
    "vendor-totals": summaries.track_vendor_totals,
    "hourly-demand": summaries.track_hourly_demand,
    "file-quality": summaries.track_file_quality,
}

_DATE_ARG_OPTIONS = {"type": date.fromisoformat}
_TIME_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "TIME"}

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse folder"},
    "landing": {"help": "the folder that files arrive in"},
    "first_day": {**_DATE_ARG_OPTIONS, "help": "YYYY-MM-DD"},
    "last_day": {**_DATE_ARG_OPTIONS, "help": "YYYY-MM-DD, included"},
    "zone_file": {"help": "the zone list as CSV"},
    "holiday_file": {"help": "CSV with a header and the fields id, date and name"},
    "rows": {
        "help": "a Parquet file or folder whose columns are named like those of staging"
    },
    "source": {"help": "the warehouse folder to take members and facts from"},
    "batch_size": {"type": int, "help": "staged rows per batch"},
    "stream": {"choices": STREAMS},
    "name": {
        "choices": reports(),
        "metavar": "name",
        "help": "one of those that the list command shows",
    },
    "statement": {"help": "a Spark SQL statement"},
    "--now": {
        **_TIME_ARG_OPTIONS,
        "help": "the run time to stamp on rows (default: the clock)",
    },
    "--mode": {"choices": setup.MODES, "default": "keep"},
    "--zones": {
        "metavar": "FILE",
        "help": f"the zone list as CSV, or '{STARTER}' for a few zones to try things on",
    },
    "--period": {
        **_TIME_ARG_OPTIONS,
        "nargs": 2,
        "help": "report on pickups from the first time up to the second",
    },
    "--order": {
        "metavar": "COLUMN",
        "help": "the numeric column that new ids follow (default: the files' order)",
    },
    "--policy": {"choices": POLICIES, "default": "strict"},
    "--window": {
        **_TIME_ARG_OPTIONS,
        "nargs": 2,
        "help": "take only pickups from the first time up to the second",
    },
    "--clamp": {
        "action": "store_true",
        "help": "move measures that don't fit to their limit instead of rejecting",
    },
    "--limit": {"type": int, "help": "take at most this many staged rows"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, such as '1 minute'",
    },
    "--rebuild": {"action": "store_true", "help": "summarise all facts anew"},
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder",
    },
    "--show": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "how many rows to print otherwise",
    },
}
_DATE_RANGE_ARGS = ("first_day", "last_day")
_POLICY_ARGS = ("--policy", "--window", "--clamp")
_OUTPUT_ARGS = ("--output", "--show")

Handler = Callable[[Warehouse, Namespace], "DataFrame | None"]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, ("warehouse", *arguments))
        return handler

    return register


def _resolve_run_time(args: Namespace) -> datetime:
    return args.now or current_run_time()


def _resolve_policy(args: Namespace) -> LoadPolicy:
    policy = replace(POLICIES[args.policy], clamps=args.clamp)
    return policy.between(*args.window) if args.window else policy


@_command("create", "--mode")
def _create(warehouse: Warehouse, args: Namespace) -> None:
    """Create the staging table, the five dimensions and the fact table."""
    setup.create_tables(warehouse, args.mode)


@_command("check-files", "landing", *_OUTPUT_ARGS)
def _check_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Profile the landing folder's CSV files and quarantine malformed lines."""
    return staging.check_delivery(warehouse, args.landing).orderBy("file_name")


@_command("stage", "landing", "--now")
def _stage(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite staging with the trips in the landing folder's CSV files."""
    staging.reload_staging(warehouse, args.landing, _resolve_run_time(args))


@_command("append", "rows", "--order", "--now")
def _append(warehouse: Warehouse, args: Namespace) -> None:
    """Append typed rows to staging. Omitted columns take their defaults."""
    staging.append_typed_rows(
        warehouse,
        warehouse.spark.read.parquet(args.rows),
        _resolve_run_time(args),
        args.order,
    )


@_command("reset")
def _reset(warehouse: Warehouse, args: Namespace) -> None:
    """Mark all staged rows as unprocessed."""
    staging.reset_processed(warehouse)


@_command("dimensions", *_DATE_RANGE_ARGS, "--zones", "--now", *_OUTPUT_ARGS)
def _update_dimensions(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Update the calendar, zone and code lookup dimensions."""
    zones_df = read_zone_list(warehouse.spark, args.zones)
    dimensions.update_dimensions(
        warehouse, zones_df, args.first_day, args.last_day, _resolve_run_time(args)
    )
    return table_counts(warehouse.spark, warehouse.folder)


@_command("holidays", "holiday_file", "--now")
def _mark_holidays(warehouse: Warehouse, args: Namespace) -> None:
    """Flag the listed dates as holidays in the calendar and clear the flag on all other dates."""
    reader = warehouse.spark.read.schema(to_ddl(HOLIDAY_LIST.columns)).options(
        header="true", escape='"', mode="FAILFAST"
    )
    dimensions.mark_holidays(
        warehouse, reader.csv(args.holiday_file), _resolve_run_time(args)
    )


@_command("load", *_POLICY_ARGS, "--limit", "--now", *_OUTPUT_ARGS)
def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load unprocessed trips from staging into the fact table."""
    facts.load_facts(
        warehouse, _resolve_policy(args), _resolve_run_time(args), args.limit
    )
    return file_outcomes(warehouse.spark, warehouse.folder).orderBy("archivo_origen")


@_command("load-batches", "batch_size", *_POLICY_ARGS, "--now", *_OUTPUT_ARGS)
def _load_batches(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the entire staging backlog in batches and report the results per batch."""
    return facts.load_in_batches(
        warehouse, args.batch_size, _resolve_run_time(args), _resolve_policy(args)
    ).orderBy("batch_no")


@_command("backfill", *_DATE_RANGE_ARGS, "--now", *_OUTPUT_ARGS)
def _backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Backfill a range of pickup dates at hourly grain and report the results per day."""
    return facts.backfill(
        warehouse, args.first_day, args.last_day, _resolve_run_time(args)
    ).orderBy("pickup_date")


@_command("retry", *_POLICY_ARGS, "--now", *_OUTPUT_ARGS)
def _retry(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Revalidate rejected trips and load those that now pass."""
    return (
        facts.retry_rejects(warehouse, _resolve_policy(args), _resolve_run_time(args))
        .groupBy("first_reason", "outcome")
        .count()
    )


@_command(
    "build",
    "landing",
    *_DATE_RANGE_ARGS,
    "--zones",
    *_POLICY_ARGS,
    "--now",
    *_OUTPUT_ARGS,
)
def _build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Clear the warehouse and rebuild it from CSV files."""
    date_range = (args.first_day, args.last_day)
    end_to_end.build_warehouse(
        warehouse,
        args.landing,
        args.zones,
        *date_range,
        _resolve_run_time(args),
        _resolve_policy(args),
    )
    return load_summary(warehouse.spark, warehouse.folder)


@_command("monthly", "landing", *_DATE_RANGE_ARGS, "--now", *_OUTPUT_ARGS)
def _load_monthly(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Add a month to the calendar and incrementally load new files."""
    end_to_end.load_month(
        warehouse, args.landing, args.first_day, args.last_day, _resolve_run_time(args)
    )
    return file_outcomes(warehouse.spark, warehouse.folder).orderBy("archivo_origen")


@_command("correct", "landing", *_POLICY_ARGS, "--now", *_OUTPUT_ARGS)
def _apply_corrections(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load corrected CSV files, replacing the staged rows, facts and rejects from their earlier versions."""
    return corrections.replace_files(
        warehouse, args.landing, _resolve_run_time(args), _resolve_policy(args)
    ).orderBy("file_name")


@_command("merge", "source", "--now", *_OUTPUT_ARGS)
def _merge(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge another warehouse's dimension members and facts into this one, remapping surrogate keys."""
    merge_log_df = merging.merge_into(
        Warehouse(warehouse.spark, args.source), warehouse, _resolve_run_time(args)
    )
    return merge_log_df.groupBy("table_name", "merge_action").count()


@_command("stream", "stream", "landing", "--every")
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    STREAMS[args.stream](warehouse, args.landing, every=args.every)


@_command("prune-zones", "zone_file", *_OUTPUT_ARGS)
def _prune_zones(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Delete zones that are neither in the zone list nor referenced by any fact."""
    return maintenance.delete_unlisted_zones(
        warehouse, read_zone_list(warehouse.spark, args.zone_file)
    )


@_command("renumber-zones", "--now")
def _renumber_zones(warehouse: Warehouse, args: Namespace) -> None:
    """Renumber zone keys sequentially from 1 and cascade the change to all facts."""
    maintenance.renumber_members(warehouse, ZONES, _resolve_run_time(args))


@_command("deduplicate", *_OUTPUT_ARGS)
def _deduplicate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Deduplicate facts, keeping the first occurrence of each."""
    return maintenance.deduplicate_facts(warehouse)


@_command("quarantine-orphans", *_OUTPUT_ARGS)
def _quarantine_orphans(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Copy facts that reference a missing dimension member to quarantine."""
    return maintenance.quarantine_orphans(warehouse).groupBy("broken_keys").count()


@_command("repair-orphans", "--now", *_OUTPUT_ARGS)
def _repair_orphans(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Remap broken foreign keys to the unknown members, and move facts with invalid time keys to quarantine."""
    return (
        maintenance.repair_orphans(warehouse, _resolve_run_time(args))
        .groupBy("outcome")
        .count()
    )


@_command("compact")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files produced by frequent loads."""
    maintenance.compact_tables(warehouse)


@_command("superseded")
def _list_obsolete_paths(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders and commit markers no longer needed by any table in this warehouse."""
    tables = (*STAR_TABLES, *DERIVED_TABLES)
    for path in chain(
        *map(warehouse.superseded, tables), warehouse.spent_markers(tables)
    ):
        print(path)


@_command("export")
def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the denormalised table of facts and their dimension labels."""
    marts.export_wide_trips(warehouse)


@_command("refresh-summary", "--rebuild")
def _refresh_summary(warehouse: Warehouse, args: Namespace) -> None:
    """Merge new facts into the daily summary per zone."""
    marts.refresh_daily_summary(warehouse, rebuild=args.rebuild)


@_command("report", "name", "--period", *_OUTPUT_ARGS)
def _run_report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a report, check, model or dry run without modifying the warehouse."""
    report = reports()[args.name]
    if not args.period:
        return report(warehouse.spark, warehouse.folder)
    if "period" not in inspect.signature(report).parameters:
        raise ValueError(f"{args.name} takes no period")
    return report(warehouse.spark, warehouse.folder, period=Period(*args.period))


@_command("sql", "statement", *_OUTPUT_ARGS)
def _run_sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    return star_ad_hoc_sql(warehouse.spark, warehouse.folder, args.statement)


def _print_reports() -> None:
    for package in PACKAGES:
        print(f"{package}:")
        for name, report in sorted(reports(package).items()):
            print(f"  {name}: {inspect.getdoc(report).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "meterhouse", description="Load, check and query a warehouse of taxi trips."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="Show the names that the report command takes.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _run(args: Namespace) -> None:
    handler, _ = _COMMANDS[args.command]
    result_df = handler(Warehouse(build_session(), args.warehouse), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_reports()
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    try:
        _run(args)
    except (
        AnalysisException,
        ConcurrentWriteError,
        FileNotFoundError,
        IntegrityError,
        ValueError,
    ) as error:
        raise SystemExit(f"meterhouse {args.command}: {error}") from None
