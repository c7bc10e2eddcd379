"""Command-line interface: ``python -m playtrail`` or ``spark-submit playtrail/__main__.py``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playtrail import jobs, models, plans, streaming
from playtrail.events import NEW_USER, EventColumns, project_events
from playtrail.functions.times import DAY_MS
from playtrail.funnel_spec import MATCH_FLOW
from playtrail.jobs.dumps import load_dump
from playtrail.jobs.extract import extract_log
from playtrail.jobs.funnel_report import write_funnel_report
from playtrail.plans.rule_tables import load_specs
from playtrail.plans.views import sql_over_views
from playtrail.sources.csv_files import export_csv
from playtrail.sources.database import Database
from playtrail.sources.dumps import read_dump_files
from playtrail.sources.files import join_path
from playtrail.sources.parquet import LOG_TABLE, register_tables, read_table
from playtrail.streaming.activation import NewUserActivation
from playtrail.streaming.funnel import FunnelDepths
from playtrail.streaming.hourly import HourlyActivity
from playtrail.streaming.ingest import LogIngest
from playtrail.streaming.live_table import read_event_stream
from playtrail.streaming.sessions import PlayerSessions
from playtrail.streaming.stalls import StalledSteps
from playtrail.window import WINDOW_DAYS, AnalysisWindow, filter_time_range
from playtrail.workspace import checkpoint

STREAMING_TABLES = {
    "ingest": LogIngest,
    "funnel": FunnelDepths,
    "hourly": HourlyActivity,
    "activation": NewUserActivation,
    "sessions": PlayerSessions,
    "stalls": StalledSteps,
}
_MAX_DISPLAY_ROWS = 50


class UsageError(Exception):
    """Raised when the arguments parse but do not describe a valid job."""


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's ``run_`` functions, keyed by name without the prefix."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith("run_"):
                    queries[name.removeprefix("run_")] = member
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playtrail").setLevel(logging.INFO)
    try:
        args.command(args)
    except (UsageError, FileExistsError) as error:
        parser.error(str(error))


def _report(args: argparse.Namespace) -> None:
    """Write the start day's funnel report as GB2312 CSV."""
    window = _parse_window(args)
    spark = _get_spark_session()
    spec = MATCH_FLOW
    if args.funnel:
        spec = load_specs(_read_source_table(spark, args, "funnel_rules")).get(
            args.funnel
        )
        if spec is None:
            raise UsageError(f"funnel_rules has no valid funnel {args.funnel!r}")
    columns = {
        "player": args.player_column,
        "time": args.time_column,
        "code": args.code_column,
        "tie_break": args.order_column,
    }
    start_day_rows = _read_time_range(
        spark, args, window.start_ms, window.start_ms + DAY_MS - 1
    )
    log = project_events(start_day_rows, **columns)
    if args.jdbc_url:
        # The report scans the data several times; checkpoint so the database is read only once.
        log = checkpoint(log)
    options = {"spec": spec, "transposed": args.transposed, "overwrite": args.overwrite}
    print(write_funnel_report(log, window, args.output, args.name, **options))


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _run(args: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    query = get_named_queries().get(args.name)
    if query is None:
        raise UsageError(f"there is no query {args.name!r}; see the list command")
    query_params = inspect.signature(query).parameters
    cli_options = {
        "output": args.output,
        "overwrite": args.overwrite,
        "name": args.export_name,
    }
    options = {
        option: value for option, value in cli_options.items() if option in query_params
    }
    if "window" in query_params:
        options["window"] = _parse_window(args)
    if "first_day" in query_params:
        options["first_day"] = _parse_window(args).start
    result = query(_get_spark_session(), args.data, **options)
    _output_result(
        result, None if "output" in query_params else args.output, args.name, args
    )


def _sql(args: argparse.Namespace) -> None:
    """Run SQL files over all tables and the window's views; each result is named after its file."""
    window = _parse_window(args)
    spark = _get_spark_session()
    if args.data:
        register_tables(spark, args.data)
    elif args.schema:
        database = _build_database(args)
        tables = database.table_names(spark, args.schema)
        database.map_tables(spark, [f"{args.schema}.{table}" for table in tables])
    statements = {file.stem: file.read_text(encoding="utf-8") for file in args.files}
    log = _read_time_range(spark, args, window.start_ms, window.end_ms)
    columns = EventColumns(args.time_column, args.player_column, args.code_column)
    result = sql_over_views(
        log, statements, window, args.new_user_code, columns=columns
    )
    _output_result(result, args.output, args.files[-1].stem, args)


def _extract(args: argparse.Namespace) -> None:
    """Extract the log from a SQL database into a table partitioned by day."""
    extracted_log = extract_log(
        _get_spark_session(),
        _build_database(args),
        args.table,
        args.output,
        args.time_column,
        args.split_by,
    )
    extracted_log.groupBy("log_day").count().orderBy("log_day").show(_MAX_DISPLAY_ROWS)


def _load_dump(args: argparse.Namespace) -> None:
    """Load raw dump files into a typed table, and quarantine invalid lines."""
    loaded = load_dump(read_dump_files(_get_spark_session(), args.files), args.output)
    loaded.groupBy("status").count().show()


def _stream(args: argparse.Namespace) -> None:
    """Stream incoming Parquet files from a folder into a live table."""
    spark = _get_spark_session()
    stream = read_event_stream(spark, args.source, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    STREAMING_TABLES[args.name](spark, args.output).start(
        stream, **trigger
    ).awaitTermination()


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("playtrail").getOrCreate()


def _parse_window(args: argparse.Namespace) -> AnalysisWindow:
    if not args.start:
        raise UsageError("--start is required")
    try:
        return AnalysisWindow.parse(args.start, args.zone, args.days)
    except ValueError as error:
        raise UsageError(
            f"no window from {args.start!r} in {args.zone!r}: {error}"
        ) from error


def _build_database(args: argparse.Namespace) -> Database:
    options = (
        json.loads(args.jdbc_options.read_text(encoding="utf-8"))
        if args.jdbc_options
        else {}
    )
    return Database(args.jdbc_url, options, args.connections)


def _read_source_table(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> DataFrame:
    return (
        read_table(spark, args.data, name)
        if args.data
        else _build_database(args).read(spark, name)
    )


def _read_time_range(
    spark: SparkSession, args: argparse.Namespace, start_ms: int, end_ms: int
) -> DataFrame:
    if args.jdbc_url:
        return _build_database(args).read_period(
            spark, args.table, args.time_column, start_ms, end_ms
        )
    return filter_time_range(
        _read_source_table(spark, args, args.table), start_ms, end_ms, args.time_column
    )


def _output_result(
    result: DataFrame, output_dir: str | None, name: str, args: argparse.Namespace
) -> None:
    if not output_dir:
        result.show(_MAX_DISPLAY_ROWS)
    elif args.csv:
        print(export_csv(result, output_dir, f"{name}.csv", overwrite=args.overwrite))
    elif args.overwrite:
        raise UsageError("only CSV exports can be overwritten")
    else:
        path = join_path(output_dir, f"{name}.parquet")
        result.write.parquet(path)
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtrail", description="Analytics for game event logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command("report", _report)
    _add_source_args(report)
    _add_window_args(report)
    report.add_argument("--output", required=True, help="folder to write the report in")
    report.add_argument(
        "--name", help="name of the report; by default made from clock and start"
    )
    report.add_argument(
        "--overwrite", action="store_true", help="replace a report of that name"
    )
    report.add_argument(
        "--transposed", action="store_true", help="one column per player"
    )
    report.add_argument("--funnel", help="a funnel of the table funnel_rules")
    report.add_argument(
        "--order-column", default="event_id", help="breaks ties; '' for none"
    )

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("name")
    run.add_argument(
        "--name", dest="export_name", help="name of the funnel report's export"
    )
    run.add_argument("--data", required=True, help="folder of <table>.parquet")
    _add_window_args(run)
    _add_output_args(run)

    sql = add_command("sql", _sql)
    sql.add_argument("files", nargs="+", type=Path)
    _add_source_args(sql)
    _add_window_args(sql)
    _add_output_args(sql)
    sql.add_argument(
        "--schema", help="database schema whose tables become queryable by name"
    )
    sql.add_argument("--new-user-code", default=NEW_USER, help="a number or a text")

    extract = add_command("extract", _extract)
    extract.add_argument("--jdbc-url", required=True)
    _add_database_args(extract)
    extract.add_argument("--output", required=True, help="folder of the copy")
    extract.add_argument(
        "--split-by", default="event_id", help="column to divide the read by"
    )

    dump = add_command("load-dump", _load_dump)
    dump.add_argument("files", help="file, folder or pattern of tab-separated dumps")
    dump.add_argument(
        "--output", required=True, help="folder of the events and the quarantine"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMING_TABLES)
    stream.add_argument(
        "--source", required=True, help="folder in which log files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder of the table and the progress"
    )
    stream.add_argument(
        "--every", help="such as '1 hour'; without it, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of <table>.parquet")
    source.add_argument("--jdbc-url", help="address of a SQL database")
    _add_database_args(parser)
    parser.add_argument("--player-column", default=EventColumns.player)
    parser.add_argument("--code-column", default=EventColumns.code)


def _add_database_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", default=LOG_TABLE, help="name of the event log")
    parser.add_argument(
        "--time-column", default=EventColumns.time, help="epoch ms or timestamps"
    )
    parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _add_window_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start", help="start date as yyyyMMdd; for a model, first held-out day"
    )
    parser.add_argument(
        "--zone", default="UTC", help="IANA time zone of the start date"
    )
    parser.add_argument(
        "--days", type=int, default=WINDOW_DAYS, help="length of the window"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="folder to write in; without it, the first rows are shown"
    )
    parser.add_argument(
        "--csv", action="store_true", help="write GB2312 CSV instead of Parquet"
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace an export of that name"
    )
