"""Command-line interface: ``closeout run JOB``, ``closeout report NAME`` and ``closeout stream NAME``.

Each command maps to a library function and exposes its parameters as options. A table is read
from its explicit path if given, then from the warehouse if a run has published it, and otherwise from
the input folder. Each run therefore sees the master table published by the previous run. Use ``@FILE``
to read arguments from a file, one per line, and keep secrets off the command line.
"""

import argparse
import getpass
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closeout.operators import (
    dialects,
    groups,
    history,
    input_checks,
    lineage,
    migration,
    quality,
    reconcile,
    retries,
    review,
    sketches,
    sync,
)
from closeout.plans import (
    group_closures,
    migrations,
    recovery,
    reports,
    request_files,
    sample_data,
    syncs,
    tracked_closures,
    whole_run_closures,
)
from closeout.plans.runs import Run, utc_now
from closeout.session import session_builder
from closeout.sources.csv_files import read_csv, read_lines, write_csv
from closeout.sources.history import History
from closeout.sources.schemas import SCHEMAS
from closeout.sources.tables import Tables
from closeout.sources.warehouse import RUN_METADATA_COLUMN, Warehouse
from closeout.streaming import monitors, requests
from closeout.streaming.micro_batches import Stream

EXIT_CANCELLED = 3

_JOB_MODULES = (
    group_closures,
    whole_run_closures,
    tracked_closures,
    request_files,
    recovery,
    migrations,
    syncs,
    reports,
    sample_data,
)
JOBS = [
    value
    for module in _JOB_MODULES
    for value in vars(module).values()
    if hasattr(value, "is_job")
]
REPORTS = [
    groups.scope_accounts,
    review.review_queue,
    review.group_errors,
    review.list_verdict,
    review.batch_verdicts,
    review.compare_policies,
    input_checks.request_corrections,
    input_checks.hold_effects,
    input_checks.merge_conflicts,
    reconcile.expected_against_actual,
    quality.group_profile,
    quality.group_pages,
    quality.find_orphans,
    quality.find_duplicates,
    quality.request_presence,
    quality.constraint_violations,
    quality.date_anomalies,
    dialects.normalize_all,
    dialects.status_disagreements,
    sketches.column_cardinality,
    sketches.heavy_groups,
    sketches.audited_accounts,
    history.run_status,
    history.outcome_summary,
    history.recent_audit,
    history.unfinished_audit,
    history.master_drift,
    retries.open_failures,
    migration.classify_mappings,
    lineage.resolve_successors,
    lineage.migration_waves,
    lineage.migration_families,
    sync.sync_preview,
]
# Maps each streaming function to the parameters that are read as streaming DataFrames.
STREAMS = {
    requests.close_on_arrival: ["requests"],
    requests.stage_request_lines: ["lines"],
    monitors.count_audit_windows: ["audit"],
    monitors.release_committed_changes: ["audit", "events"],
    monitors.watch_stalled_runs: ["events"],
}
# Maps parameter names to table names.
TABLES = {
    "accounts": "accounts",
    "rows": "accounts",
    "source": "accounts",
    "requests": "close_requests",
    "holds": "account_holds",
    "progress": "close_progress",
    "reviewed": "reviewed_changes",
    "audit": "close_audit",
    "events": "run_events",
    "customer_accounts": "customer_accounts",
    "account_map": "account_map",
    "feed": "migrated_feed",
    "customers": "customer_records",
    "target": "customer_records",
    "lines": "inbound_lines",
    "extracts": "inbound_lines",
}
# Parameters whose path is a folder of raw CSV files, mapped to their feed names.
FEEDS = {"lines": "close", "extracts": "extract"}

_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": datetime.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    return options.handler(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    flags = options.commit, options.reload
    run = Run(
        warehouse,
        options.run_id,
        options.run_time,
        options.user,
        *flags,
        _load_history(spark, options),
    )
    result = options.function(run, **_build_arguments(spark, options))
    print(
        f"{'Run' if run.commit else 'Preview of run'} {run.id}: {result.status} {result.comments or ''}"
    )
    for table, location in result.locations.items():
        print(f"  {table}: {location}")
    return 0 if result.succeeded else EXIT_CANCELLED


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    report_df = options.function(**_build_arguments(spark, options))
    if options.output is None:
        report_df.show(truncate=40)
    elif options.format == "csv":
        write_csv(report_df, options.output)
    else:
        report_df.write.parquet(options.output)
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    # The other streams do not modify accounts, so their run ids cannot conflict with historical ones.
    run_history = (
        _load_history(spark, options)
        if options.function is requests.close_on_arrival
        else History()
    )
    warehouse = Warehouse(spark, options.warehouse)
    stream = Stream(
        warehouse,
        options.interval,
        user=options.user,
        first_run_id=options.first_run_id,
        history=run_history,
    )
    options.function(stream, **_build_arguments(spark, options)).awaitTermination()
    return 0


def _load_history(spark: SparkSession, options: argparse.Namespace) -> History:
    """Load the input folder's audit log and run events, which precede those in the warehouse."""
    tables = Tables(spark, options.input)
    log_tables = ("close_audit", "run_events") if options.input else ()
    return History(
        *(tables.read(name) if tables.has(name) else None for name in log_tables)
    )


def _build_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    arguments = {}
    for name, parameter in inspect.signature(options.function).parameters.items():
        if name in STREAMS.get(options.function, ()):
            read_options = (
                {"maxBytesPerTrigger": str(options.batch_bytes)}
                if options.batch_bytes
                else {}
            )
            arguments[name] = Tables(spark, options.input).stream(
                TABLES[name], **read_options
            )
        elif name == "tables":
            tables = {
                table: _read_current_table(spark, options, table) for table in SCHEMAS
            }
            arguments[name] = {
                table: df for table, df in tables.items() if df is not None
            }
        elif _is_dataframe_parameter(parameter):
            arguments[name] = _load_table_argument(spark, options, name)
            if arguments[name] is None and parameter.default is parameter.empty:
                raise SystemExit(
                    f"No table {TABLES[name]} was found; give --input or {_to_cli_flag(name)}"
                )
        elif parameter.annotation in _OPTION_TYPES:
            arguments[name] = getattr(options, name)
    return arguments


def _load_table_argument(
    spark: SparkSession, options: argparse.Namespace, parameter: str
) -> DataFrame | None:
    path = getattr(options, parameter)
    if path is None:
        return (
            _read_current_table(spark, options, TABLES[parameter])
            if parameter in TABLES
            else None
        )
    if path.startswith("table:"):
        return spark.table(path.removeprefix("table:"))
    if parameter in FEEDS:
        return read_lines(spark, path, FEEDS[parameter])
    if path.endswith(".csv") and parameter in TABLES:
        return read_csv(spark, path, SCHEMAS[TABLES[parameter]])
    return spark.read.parquet(path).drop(RUN_METADATA_COLUMN)


def _read_current_table(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> DataFrame | None:
    """Read a table from the warehouse, falling back to the input folder. Audit and event logs union both."""
    input_df = published_df = None
    if options.input and Tables(spark, options.input).has(table):
        input_df = Tables(spark, options.input).read_as_stored(table)
    if options.warehouse:
        warehouse = Warehouse(spark, options.warehouse)
        if table == "run_events":
            published_df = warehouse.events().drop("job")
        elif warehouse.has(table):
            published_df = warehouse.read(table)
    if input_df is None or published_df is None:
        return published_df if input_df is None else input_df
    if table in ("close_audit", "run_events"):
        return input_df.unionByName(published_df, allowMissingColumns=True)
    return published_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closeout", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    for command in _add_subcommands(
        subparsers, "run", "preview or commit a job", JOBS, _run
    ):
        command.add_argument(
            "--warehouse", required=True, help="folder that the run publishes to"
        )
        command.add_argument(
            "--run-id", type=int, required=True, help="use the same id to restart a run"
        )
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, default=utc_now(), help="UTC"
        )
        command.add_argument("--user", default=getpass.getuser())
        command.add_argument(
            "--commit", action="store_true", help="publish; without this, only preview"
        )
        command.add_argument(
            "--reload",
            action="store_true",
            help="replace the published master with the one given",
        )

    for command in _add_subcommands(
        subparsers, "report", "show or write a report", REPORTS, _report
    ):
        command.add_argument("--warehouse", help="folder of published tables")
        command.add_argument(
            "--output",
            help="new folder for the report; without it, show the first rows",
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    for command in _add_subcommands(
        subparsers, "stream", "start or resume a stream", list(STREAMS), _stream
    ):
        command.add_argument(
            "--warehouse", required=True, help="the stream's own folder"
        )
        command.add_argument(
            "--interval", help='such as "1 minute"; without it, catch up and stop'
        )
        command.add_argument(
            "--first-run-id",
            type=int,
            default=0,
            help="the run id of the first micro-batch",
        )
        command.add_argument(
            "--batch-bytes", type=int, help="most input per micro-batch"
        )
        command.add_argument("--user", default=getpass.getuser())
    return parser


def _add_subcommands(
    subparsers: Any,
    kind: str,
    help_text: str,
    functions: list[Callable],
    handler: Callable,
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each function, exposing its parameters as options."""
    command_subparsers = subparsers.add_parser(kind, help=help_text).add_subparsers(
        required=True, metavar="NAME"
    )
    commands = []
    for function in functions:
        doc = inspect.getdoc(function).replace("``", "").replace("%", "%%")
        command = command_subparsers.add_parser(
            function.__name__, help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(function=function, handler=handler)
        command.add_argument(
            "--input",
            required=function in STREAMS,
            help="folder of <table>.parquet inputs",
        )
        for name, parameter in inspect.signature(function).parameters.items():
            if _is_dataframe_parameter(parameter) and name not in STREAMS.get(
                function, ()
            ):
                source_help = (
                    "a folder of CSV files"
                    if name in FEEDS
                    else "a Parquet path, a .csv path"
                )
                command.add_argument(
                    _to_cli_flag(name),
                    metavar="PATH",
                    help=f"{source_help} or table:NAME",
                )
            elif parameter.annotation in _OPTION_TYPES:
                default = utc_now() if name == "now" else parameter.default
                option_kwargs = (
                    {"required": True}
                    if default is parameter.empty
                    else {"default": default}
                )
                command.add_argument(
                    _to_cli_flag(name),
                    **option_kwargs,
                    **_OPTION_TYPES[parameter.annotation],
                )
        commands.append(command)
    return commands


def _is_dataframe_parameter(parameter: inspect.Parameter) -> bool:
    return parameter.annotation in (DataFrame, DataFrame | None)


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
