"""Load, conform and reconcile facility-level health counts.

Every command writes to --store. Each input table is read from the store if it exists there, and
otherwise from the first --input directory that contains it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tritally.database.layouts import read_installation
from tritally.jobs.analytics import load_analytics
from tritally.jobs.backfill import backfill_data_values
from tritally.jobs.bookkeeping import ROW_COUNTS, unanswered_requests
from tritally.jobs.compaction import compact_analytics
from tritally.jobs.data_values import (
    load_data_values,
    load_on_short_key,
    rebucket_facts,
)
from tritally.jobs.database_analytics import load_analytics_into_database
from tritally.jobs.database_facts import upsert_into_database
from tritally.jobs.database_in_place import (
    publish_report_in_place,
    refresh_in_place,
    replace_warehouse_in_place,
)
from tritally.jobs.database_refresh import refresh_database
from tritally.jobs.dimensions import refresh_dimensions
from tritally.jobs.export import export_indicator_rows
from tritally.jobs.fetch import FEEDS, fetch_feeds, plan_requests, read_feed_settings
from tritally.jobs.full_refresh import refresh_everything
from tritally.jobs.history import write_value_history
from tritally.jobs.landings import load_landings
from tritally.jobs.masters import (
    build_master,
    build_wide_master,
    refresh_masters,
    relabel_masters,
)
from tritally.jobs.publication import publish_by_rules
from tritally.jobs.report import publish_report, report_table
from tritally.jobs.site_codes import publish_repaired_report
from tritally.jobs.transfer import (
    UPSERT_KEYS,
    get_configured_database,
    get_key_constraints,
    read_stored_table,
)
from tritally.jobs.warehouse import load_warehouse
from tritally.operators.indicators import Rules
from tritally.operators.rule_table import RuleTable
from tritally.plans.options import LoadOptions
from tritally.presets import (
    FISCAL_YEAR,
    RAW_SOURCES,
    REPORT_RULES,
    fiscal_year_quarters,
    restrict_rules_to_quarter,
)
from tritally.schemas import SCHEMAS
from tritally.session import build_session, run_concurrently
from tritally.sinks.formats import FORMATS
from tritally.sinks.store import Store
from tritally.sources.catalog import read_catalog
from tritally.sources.extracts import ExtractScope
from tritally.sources.fetch import CallPolicy, Transport, call_outcome
from tritally.sources.responses import DATA_VALUES, read_landed_files
from tritally.sources.tables import Tables
from tritally.streaming.corrections import start_corrections
from tritally.streaming.facts import (
    merge_streamed_values,
    start_data_values_upsert,
    start_master_append,
)
from tritally.streaming.monitors import start_feed_health, start_ledger_status
from tritally.streaming.runner import read_stream
from tritally.streaming.totals import start_concordance, start_county_totals

Arguments = argparse.Namespace
Option = tuple[str, dict[str, Any]]

_QUERY_PACKAGES = ("reports", "audits", "models", "plans", "sources")
_COMMANDS: list[
    tuple[str, Callable[[Tables, Store, Arguments], None], Sequence[Option]]
] = []


def discover_read_only_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in the query packages that take `(spark, data_dir)`, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"tritally.{package}").__path__
        ):
            module = importlib.import_module(f"tritally.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def _option(name: str, help: str, **kwargs: Any) -> Option:
    return name, {"help": help, **kwargs}


def _command(name: str, *options: Option):
    def register(handler: Callable[[Tables, Store, Arguments], None]):
        _COMMANDS.append((name, handler, options))
        return handler

    return register


def _dataclass_from_args(settings_class: type, arguments: Arguments):
    """Instantiate a dataclass from the arguments that match its field names, ignoring unset ones."""
    field_values = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(settings_class)
    }
    return settings_class(
        **{name: value for name, value in field_values.items() if value is not None}
    )


def calendar_quarter(text: str) -> tuple[int, int]:
    """Parse a string such as `2024Q2` into `(year, quarter)`."""
    year, quarter = map(int, text.split("Q"))
    return year, quarter


def _resolve_rules(tables: Tables, arguments: Arguments) -> Rules:
    if not arguments.stored_rules:
        return (
            restrict_rules_to_quarter(*arguments.quarter)
            if arguments.quarter
            else REPORT_RULES
        )
    rules = RuleTable.of(tables["indicator_rules"])
    return rules.for_quarter(*arguments.quarter) if arguments.quarter else rules


def _resolve_fiscal_quarters(arguments: Arguments) -> Mapping[str, str]:
    return fiscal_year_quarters(arguments.fiscal_year)


_DATE_OPTIONS = (
    _option("--start-date", "first day, as 2024-01-01", type=date.fromisoformat),
    _option("--end-date", "last day", type=date.fromisoformat),
)
_LOAD_OPTIONS = (
    *_DATE_OPTIONS,
    _option(
        "--last-n-months", "this month and those before it, instead of dates", type=int
    ),
    _option("--program-area", "only the catalog rows of this programme area"),
    _option("--dataset", "only the catalog rows of this dataset"),
    _option("--limit", "only this many catalog rows", type=int, dest="row_limit"),
    _option(
        "--resume",
        "skip the units that the ledger calls completed",
        action="store_true",
    ),
    _option("--update", "skip the units that already have facts", action="store_true"),
)
_EXTRACT_SCOPE_OPTIONS = (
    *_DATE_OPTIONS,
    _option("--indicators", "the warehouse's indicator names", nargs="+"),
)
_RULE_OPTIONS = (
    _option(
        "--stored-rules",
        "take the definitions from the table indicator_rules",
        action="store_true",
    ),
    _option(
        "--quarter",
        "limit every rule to one calendar quarter, as 2024Q2",
        type=calendar_quarter,
    ),
)
_FISCAL_YEAR_OPTION = _option(
    "--fiscal-year",
    "the year whose quarters the masters label",
    type=int,
    default=FISCAL_YEAR,
)
_STREAM_OPTIONS = (
    _option(
        "--landing",
        "the folder whose <table>.parquet folders receive files",
        required=True,
    ),
    _option(
        "--interval",
        "keep running at this interval, as '5 minutes'; by default, catch up and stop",
    ),
)
_FORMAT_OPTION = _option(
    "--format", "the file format to write", choices=FORMATS, default="parquet"
)
_CALL_OPTIONS = (
    _option(
        "--settings",
        "TOML file of endpoints and what to ask them",
        type=Path,
        required=True,
    ),
    _option("--concurrent-calls", "the most calls to have open at once", type=int),
    _option(
        "--calls-per-second",
        "the most calls to start in a second, over all callers",
        type=float,
    ),
    _option(
        "--pause-folder",
        "shared folder through which a Retry-After holds back every caller of that system",
    ),
    *_LOAD_OPTIONS,
)
_NAME_MAPPING_OPTION = _option(
    "--names", "TOML file of what the database calls its tables and columns", type=Path
)


def _prepare_fetch(
    tables: Tables, arguments: Arguments, feeds: Sequence[str]
) -> tuple[DataFrame, Transport, CallPolicy]:
    options = _dataclass_from_args(LoadOptions, arguments)
    if not options.limits_months:
        raise ValueError(
            "Give both a start and an end date, or a number of last months."
        )
    settings, transport = read_feed_settings(arguments.settings)
    requests_df = plan_requests(options.as_run(tables.spark), tables, feeds, settings)
    return requests_df, transport, _dataclass_from_args(CallPolicy, arguments)


def _print_counts(row_counts: Mapping[str, int]) -> None:
    print(", ".join(f"{name}: {count}" for name, count in row_counts.items()))


@_command(
    "fetch",
    _option("--feeds", "the feeds to fetch", nargs="+", choices=FEEDS, default=FEEDS),
    *_CALL_OPTIONS,
)
def _fetch(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Call the source APIs and store the raw responses."""
    requests_df, transport, policy = _prepare_fetch(tables, arguments, arguments.feeds)
    responses_df = fetch_feeds(requests_df, store, transport, policy)
    responses_df.groupBy(
        "source_system", "feed", call_outcome().alias("outcome")
    ).count().show(truncate=False)


@_command("backfill", *_CALL_OPTIONS)
def _backfill(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Backfill data values over a long date range, log every API call, and show the ranges that failed."""
    requests_df, transport, policy = _prepare_fetch(tables, arguments, [DATA_VALUES])
    backfill_data_values(requests_df, store, transport, policy)
    failed_df = unanswered_requests(store, "backfill").read()
    failed_df.select(
        "source_system", "subject", "area_unit", "start_date", "end_date", "outcome"
    ).show(truncate=False)


@_command(
    "import-catalog",
    _option("sheet", "the CSV file"),
    _option("--separator", "the character between cells", default=","),
    _option(
        "--in-line-order",
        "the sheet has no Row column; take its lines as they come",
        action="store_true",
    ),
)
def _import_catalog(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Overwrite the element catalog from the manually maintained CSV file."""
    catalog_df = read_catalog(
        store.spark, arguments.sheet, arguments.separator, arguments.in_line_order
    )
    store.table("element_catalog").replace(catalog_df)


@_command(
    "load-data-values",
    _option("--source", "load only this system's responses", choices=RAW_SOURCES),
    _option(
        "--files",
        "load the --source bodies in this folder, one per file, instead of landed calls",
    ),
    _option(
        "--short-key",
        "keep one row per element, org unit and period",
        action="store_true",
    ),
)
def _load_data_values(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Upsert landed data value sets into the raw facts."""
    if arguments.files:
        if not arguments.source:
            raise ValueError("Say with --source which system the files came from.")
        request = {
            "feed": DATA_VALUES,
            "source_system": arguments.source,
            "subject": arguments.files,
        }
        tables = tables.replacing(
            api_responses=read_landed_files(store.spark, arguments.files, **request)
        )
    (load_on_short_key if arguments.short_key else load_data_values)(
        tables, store, arguments.source
    )


@_command(
    "load-landings",
    _option(
        "--since", "leave out the landings before this day", type=date.fromisoformat
    ),
    _option(
        "--through",
        "the last day whose landing is complete; by default yesterday",
        type=date.fromisoformat,
    ),
    _FISCAL_YEAR_OPTION,
)
def _load_landings(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Incrementally load pending landing dates into facts, masters and value history, and show recent load counts."""
    end_date = arguments.through or date.today() - timedelta(days=1)
    log_df = load_landings(
        tables, store, end_date, _resolve_fiscal_quarters(arguments), arguments.since
    )
    log_df.groupBy("landing_date").sum("inserted", "changed", "unchanged").sort(
        "landing_date", ascending=False
    ).show()


@_command("load-lookups")
def _load_lookups(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Refresh the element, combo and org unit lookups, and show any that remain stale."""
    refresh_dimensions(tables, store)
    _print_counts(store.table("quarantine/metadata").note(ROW_COUNTS))
    store.table("stale_lists").read().show()


@_command("load-warehouse", *_EXTRACT_SCOPE_OPTIONS)
def _load_warehouse(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Rebuild the warehouse facts from landed extract pages."""
    load_warehouse(tables, store, _dataclass_from_args(ExtractScope, arguments))


@_command("load-analytics", *_LOAD_OPTIONS)
def _load_analytics(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Append landed analytics tables, and record each load unit in the ledger."""
    result = load_analytics(tables, store, _dataclass_from_args(LoadOptions, arguments))
    _print_counts(result.row_counts)
    result.units.groupBy("outcome").count().show()


@_command("compact-analytics")
def _compact_analytics(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Deduplicate the analytics facts, keeping the most recently loaded rows."""
    compact_analytics(tables, store)


@_command(
    "build-master",
    _option("source", "whose master to build", choices=RAW_SOURCES),
    _FISCAL_YEAR_OPTION,
    _option(
        "--wide",
        "build the unparsed wide master instead, unless it exists",
        action="store_true",
    ),
)
def _build_master(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Rebuild a master table."""
    if arguments.wide:
        build_wide_master(tables, store, arguments.source)
    else:
        build_master(
            tables, store, arguments.source, _resolve_fiscal_quarters(arguments)
        )


@_command("refresh-masters")
def _refresh_masters(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Merge lookup and fact changes from the latest loads into both master tables."""
    refresh_masters(tables, store).groupBy(
        "source_system", "change_kind"
    ).count().show()


@_command("relabel-masters")
def _relabel_masters(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Apply lookup changes to both master tables, and show the number of relabelled rows."""
    relabel_masters(tables, store).groupBy(
        "source_system", "changed_lookups"
    ).count().show()


@_command("rebucket")
def _rebucket_tables(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Rebucket the fact, master and history tables based on their current size, or on --buckets if set."""
    print(rebucket_facts(store).count, "buckets")


@_command("history")
def _update_history(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Add landed data values to the raw fact history. Run this before loading them."""
    write_value_history(tables, store)


@_command("report", *_RULE_OPTIONS)
def _publish_report(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Publish the concordance report as CSV, and print its path."""
    publish_report(tables, store, _resolve_rules(tables, arguments))
    print(*report_table(store).folders())


@_command("repair-codes", *_RULE_OPTIONS)
def _repair_codes(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Publish a separate report with DATIM site codes repaired from KHIS, and print its path."""
    publish_repaired_report(tables, store, _resolve_rules(tables, arguments))
    print(*store.table("repaired_report").folders())


@_command("export", *_RULE_OPTIONS, _FORMAT_OPTION)
def _export(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Export the report's underlying fact rows, and print the output paths."""
    for name in export_indicator_rows(
        tables, store, _resolve_rules(tables, arguments), FORMATS[arguments.format]
    ):
        print(*store.table(f"export/{name}").folders())


@_command(
    "publish",
    _option("--export-store", "write the export here instead of to the store"),
    _FISCAL_YEAR_OPTION,
    _FORMAT_OPTION,
)
def _publish(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Publish the export and report for all definitions in indicator_rules, and print the report path."""
    export_store = Store(store.spark, arguments.export_store or store.root)
    rules_df = tables["indicator_rules"]
    publish_by_rules(
        tables,
        rules_df,
        store,
        arguments.fiscal_year,
        export_store,
        FORMATS[arguments.format],
    )
    print(*report_table(store).folders())


@_command(
    "refresh-all",
    _option("run_name", "give a stopped run's name to go on with it"),
    *_RULE_OPTIONS,
    *_EXTRACT_SCOPE_OPTIONS,
    _FISCAL_YEAR_OPTION,
)
def _refresh_all(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Run the loaders, both master builds and the report, and print the report path."""
    scope = _dataclass_from_args(ExtractScope, arguments)
    rules = _resolve_rules(tables, arguments)
    refresh_everything(
        tables,
        store,
        arguments.run_name,
        scope,
        rules,
        _resolve_fiscal_quarters(arguments),
    )
    print(*report_table(store).folders())


@_command(
    "to-database",
    _option("table", "what to copy", choices=UPSERT_KEYS),
    _option(
        "--mode",
        "what becomes of the rows there",
        choices=["replace", "append", "upsert"],
        default="replace",
    ),
)
def _write_to_database(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Atomically write a fact, lookup or master table to the configured database."""
    name = arguments.table
    database = get_configured_database(store.spark)
    replace = partial(database.replace, revise=True)
    upsert = partial(database.upsert, key=UPSERT_KEYS[name])
    write = {"replace": replace, "append": database.append, "upsert": upsert}[
        arguments.mode
    ]
    write(
        name,
        tables[name] if name in SCHEMAS else store.table(name).read(),
        constraints=get_key_constraints(name),
    )


@_command(
    "from-database",
    _option("table", "what to copy", choices=SCHEMAS),
    _option("--query", "SQL that gives the table's columns under our names"),
)
def _copy_from_database(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Copy a table from the configured database to a new Parquet directory, for use as input to other commands."""
    df = read_stored_table(
        store.spark,
        get_configured_database(store.spark),
        arguments.table,
        arguments.query,
    )
    df.write.parquet(f"{store.root}/{arguments.table}.parquet")


@_command(
    "load-database",
    _option("--source", "load only this system's responses", choices=RAW_SOURCES),
)
def _load_database(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Upsert landed data value sets into the fact tables of the configured database."""
    upsert_into_database(
        tables, get_configured_database(store.spark), store, arguments.source
    )


@_command("load-database-analytics", _NAME_MAPPING_OPTION, *_LOAD_OPTIONS)
def _load_database_analytics(
    tables: Tables, store: Store, arguments: Arguments
) -> None:
    """Append landed analytics tables to the fact table and ledger of the configured database."""
    options = _dataclass_from_args(LoadOptions, arguments)
    layouts = read_installation(arguments.names)
    units_df = load_analytics_into_database(
        tables, get_configured_database(store.spark), store, options, layouts
    )
    units_df.groupBy("outcome").count().show()


@_command("refresh-in-place", _NAME_MAPPING_OPTION, _FISCAL_YEAR_OPTION)
def _refresh_in_place(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Load lookups and facts and rebuild the masters in place, in an existing installation's tables."""
    database = get_configured_database(store.spark)
    layouts = read_installation(arguments.names)
    refresh_in_place(
        tables, database, store, layouts, _resolve_fiscal_quarters(arguments)
    )


@_command("load-database-warehouse", _NAME_MAPPING_OPTION, *_EXTRACT_SCOPE_OPTIONS)
def _load_database_warehouse(
    tables: Tables, store: Store, arguments: Arguments
) -> None:
    """Rebuild an existing installation's warehouse fact table in place from landed extract pages."""
    database = get_configured_database(store.spark)
    layouts = read_installation(arguments.names)
    warehouse_facts = load_warehouse(
        tables, store, _dataclass_from_args(ExtractScope, arguments)
    )
    replace_warehouse_in_place(warehouse_facts, database, store, layouts)


@_command("report-in-place", _NAME_MAPPING_OPTION, *_RULE_OPTIONS)
def _report_in_place(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Publish the report from an existing installation's master and warehouse tables, and print its path."""
    database = get_configured_database(store.spark)
    layouts = read_installation(arguments.names)
    publish_report_in_place(database, store, layouts, _resolve_rules(tables, arguments))
    print(*report_table(store).folders())


@_command(
    "refresh-database",
    _option(
        "--facts",
        "the database's tables of raw facts",
        nargs="+",
        default=["data_values"],
    ),
    _option(
        "--table",
        "another table's name here and in the database",
        nargs=2,
        action="append",
        default=[],
    ),
    *_RULE_OPTIONS,
    _FISCAL_YEAR_OPTION,
)
def _refresh_database(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Refresh lookups and masters in the configured database, publish the report, and print its path."""
    database = get_configured_database(store.spark)
    table_names = dict(arguments.table)
    rules = _resolve_rules(tables, arguments)
    refresh_database(
        database,
        tables["api_responses"],
        store,
        table_names,
        arguments.fiscal_year,
        rules,
        arguments.facts,
    )
    print(*report_table(store).folders())


@_command("unused", _option("table", "a table of the store, by its folder's name"))
def _list_unused_folders(tables: Tables, store: Store, arguments: Arguments) -> None:
    """List a table's unused directories so that a retention policy can delete them."""
    print(*store.table(arguments.table).unused_folders(), sep="\n")


@_command("absorb-stream")
def _merge_streamed_values(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Upsert values streamed since the last merge into the raw facts, making them available to masters and reports."""
    merge_streamed_values(tables, store)


@_command(
    "stream",
    _option(
        "name",
        "what to keep current",
        choices=["values", "masters", "report", "counties", "ledger", "feeds"],
    ),
    *_STREAM_OPTIONS,
)
def _stream(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Run a streaming job that updates a table as new files arrive."""

    def read_landing_stream(table_name: str) -> DataFrame:
        return read_stream(store.spark, arguments.landing, table_name)

    sink_kwargs = {"store": store, "interval": arguments.interval}
    query_starters = {
        "values": lambda: [
            start_data_values_upsert(
                read_landing_stream("api_responses"), **sink_kwargs
            )
        ],
        "masters": lambda: [
            start_master_append(
                read_landing_stream("data_values"),
                tables,
                source_system=system,
                **sink_kwargs,
            )
            for system in RAW_SOURCES
        ],
        "report": lambda: [
            start_concordance(
                read_landing_stream("data_values"),
                read_landing_stream("ndw_facts"),
                tables,
                **sink_kwargs,
            )
        ],
        "counties": lambda: [
            start_county_totals(read_landing_stream("analytics_facts"), **sink_kwargs)
        ],
        "ledger": lambda: [
            start_ledger_status(read_landing_stream("load_ledger"), **sink_kwargs)
        ],
        "feeds": lambda: [
            start_feed_health(read_landing_stream("api_responses"), **sink_kwargs)
        ],
    }
    run_concurrently(
        store.spark,
        *(query.awaitTermination for query in query_starters[arguments.name]()),
    )


@_command("stream-corrections", *_STREAM_OPTIONS, *_RULE_OPTIONS, _FISCAL_YEAR_OPTION)
def _stream_corrections(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Propagate data values to the facts, masters and report as API responses arrive."""
    responses_df = read_stream(store.spark, arguments.landing, "api_responses")
    rules = _resolve_rules(tables, arguments)
    query = start_corrections(
        responses_df,
        tables,
        store,
        rules,
        _resolve_fiscal_quarters(arguments),
        arguments.interval,
    )
    query.awaitTermination()


@_command(
    "query",
    _option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_read_only_queries()),
        metavar="NAME",
    ),
    _FORMAT_OPTION,
)
def _run_query(tables: Tables, store: Store, arguments: Arguments) -> None:
    """Run a report, audit, model or plan, and print the output path."""
    result_table = store.table(f"queries/{arguments.name}", FORMATS[arguments.format])
    result_table.replace(
        discover_read_only_queries()[arguments.name](
            store.spark, [store.root, *arguments.input]
        )
    )
    print(*result_table.folders())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="tritally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("--store", required=True, help="the folder to write to")
        subparser.add_argument(
            "--input", action="append", default=[], help="a folder of input tables"
        )
        subparser.add_argument(
            "--rebalance", action="store_true", help="spend a shuffle on larger files"
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            help="buckets per period for new fact tables; by default by size",
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    store = Store(spark, arguments.store, arguments.rebalance, arguments.buckets)
    try:
        arguments.handler(Tables(spark, store.root, *arguments.input), store, arguments)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"tritally: {exc}") from exc
