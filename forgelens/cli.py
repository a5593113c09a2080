"""Import, validate and analyse the event archive of a code-hosting site.

Commands exit with status 1 if a day or file is rejected, so that a scheduler can alert and retry.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forgelens.graph import queries as graph_queries
from forgelens.ingest import days, incremental, merges
from forgelens.ingest import queries as ingest_queries
from forgelens.ingest.backfill import FIELD_TYPES, Field, backfill_columns
from forgelens.ingest.quarantine import QUARANTINE, Quarantine
from forgelens.ingest.refresh import refresh_dashboard
from forgelens.ingest.runs import publish_after_import
from forgelens.models import queries as model_queries
from forgelens.operators.calendars import date_range
from forgelens.plans import queries as plan_queries
from forgelens.quality import queries as quality_queries
from forgelens.quality.archive import (
    hours_without_files,
    raw_key_census,
    count_by_archive_day,
)
from forgelens.quality.refetch import (
    archive_store_reconciliation,
    metric_changes_after_reload,
)
from forgelens.schema import FETCHED_EVENT, FLAT_EVENT, STORED_EVENT
from forgelens.scratch import Scratch
from forgelens.session import build_session
from forgelens.sources.archive import list_files, read_days, read_files, stream_lines
from forgelens.sources.tables import stream_parquet
from forgelens.streaming import bursts, commits, feeds, first_hour, members, sessions
from forgelens.warehouse import queries as warehouse_queries
from forgelens.warehouse import summaries, views
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.compaction import TARGET_BYTES, compact
from forgelens.warehouse.events import EVENTS, EventTable
from forgelens.warehouse.journal import TableBusy
from forgelens.warehouse.saved_views import open_for_sql, save_view
from forgelens.warehouse.table import Table

_QUERY_MODULES = (
    plan_queries,
    quality_queries,
    graph_queries,
    model_queries,
    warehouse_queries,
    ingest_queries,
)

# Job name -> (function, input Parquet schema). The schema is None for hourly archive files.
_STREAMING_JOBS = {
    "zero-commit-devs": (commits.track_zero_commit_devs, FLAT_EVENT),
    "daily-commits": (commits.track_daily_commits, FETCHED_EVENT),
    "repo-members": (members.track_repo_members, FLAT_EVENT),
    "sessions": (sessions.track_actor_sessions, FLAT_EVENT),
    "push-bursts": (bursts.track_push_bursts, FLAT_EVENT),
    "first-hour-pushes": (first_hour.track_first_hour_pushes, FLAT_EVENT),
    "distinct-events": (feeds.track_distinct_events, None),
    "hourly-activity": (feeds.track_hourly_activity, None),
}

# Each check takes the stored events and the raw archive lines.
_ARCHIVE_CHECKS = {
    "keys": lambda events, lines: raw_key_census(lines),
    "reconcile": archive_store_reconciliation,
    "reload-preview": metric_changes_after_reload,
}

_PARAMETER_TYPES = {
    "string": str,
    "int": int,
    "double": float,
    "decimal": Decimal,
    "boolean": lambda text: {"true": True, "false": False}[text.lower()],
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
}

_APPENDED_TABLES = {
    layout.name: layout
    for layout in (
        EVENTS,
        QUARANTINE,
        bursts.PUSH_SLOTS,
        commits.ZERO_COMMIT_STEPS,
        feeds.EVENT_FEED,
        feeds.HOURLY_ADDITIONS,
        first_hour.CREATIONS_AND_PUSHES,
        first_hour.FIRST_HOUR_PUSHES,
        members.FIRST_PUSHES,
        members.NOTICES,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), options.warehouse, options.database)
    try:
        return options.command(warehouse, options) or 0
    except (
        days.DayRefused,
        views.DayNotLoaded,
        TableBusy,
        OSError,
        AnalysisException,
    ) as error:
        print(error)
        return 1


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries by name. Each maps a session and a data directory to a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and inspect.signature(function).return_annotation is DataFrame
    }


def _import_day(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Append one archive day to the event table."""
    return _print_day_reports(
        [days.import_day(warehouse, options.archive, options.day)]
    )


def _import_range(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Import the days in a date range that are not loaded yet."""
    return _print_day_reports(
        days.import_range(warehouse, options.archive, options.day, options.last_day)
    )


def _import_new(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Import the hourly files that have landed since the last run."""
    file_reports = incremental.import_new_files(
        warehouse, options.archive, options.files_per_batch
    )
    for report in file_reports:
        print(report)
    return int(any(report.refused for report in file_reports))


def _reload(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Overwrite stored days with the current archive data."""
    return _print_day_reports(
        days.reload_days(warehouse, options.archive, options.days)
    )


def _append(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Append daily batches of decoded events from Parquet."""
    fetched_events = warehouse.spark.read.schema(FETCHED_EVENT).parquet(
        *options.sources
    )
    return _print_day_reports(days.append_batches(warehouse, fetched_events))


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Insert events for the given days, skipping ids that are already stored."""
    merges.merge_new_events(
        warehouse, read_days(warehouse.spark, options.archive, options.days)
    )


def _upsert(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert events by id for the given days."""
    merges.upsert_events(
        warehouse, read_days(warehouse.spark, options.archive, options.days)
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add columns to the event table and backfill them from the given archive days."""
    lines = read_days(warehouse.spark, options.archive, options.days)
    print(backfill_columns(warehouse, lines, options.field))


def _validate(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Check whether the given days would load, and quarantine their invalid lines."""
    lines = read_days(warehouse.spark, options.archive, options.days)
    with Scratch(warehouse.spark) as scratch:
        daily_counts = count_by_archive_day(
            Quarantine(warehouse).for_writing().screen(lines, scratch)
        )
        daily_counts.orderBy("archive_date").show(len(options.days))
        return int(not daily_counts.filter(~daily_counts.would_load).isEmpty())


def _inspect(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a data quality check on the archive files for a date range."""
    spark = warehouse.spark
    dates = date_range(options.day, options.last_day or options.day)
    files = list_files(spark, options.archive, dates)
    if check := _ARCHIVE_CHECKS.get(options.check):
        events = EventTable(warehouse).read().select(*STORED_EVENT.names)
        _write_or_show(check(events, read_files(spark, files)), options)
    else:
        _write_or_show(hours_without_files(spark, files, dates[0], dates[-1]), options)


def _deduplicate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the event table with one row per id."""
    EventTable(warehouse).for_writing().deduplicate()


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files created by appends to a table."""
    table = Table(warehouse, _APPENDED_TABLES[options.table]).for_writing()
    print(len(compact(table, options.target_mb << 20)), "partitions compacted")


def _summarize(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge loaded days, and changes to earlier ones, into the developer-day summary."""
    for day in summaries.update_summary(warehouse, options.days):
        print(day, "merged")


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish the metric views if the day's latest import succeeded."""
    publish_after_import(warehouse, options.day, options.rows_suffice)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Import new days, publish the views, and output the dashboard time series."""
    result = refresh_dashboard(warehouse, options.archive)
    _write_or_show(result.series.orderBy("events_date", ascending=False), options)
    for day in result.missed:
        print(f"{day} has files but was never loaded; bring it in with import-range")
    return _print_day_reports(result.days) | bool(result.missed)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run SQL over the event table, the metric views and the saved views."""
    _write_or_show(
        open_for_sql(warehouse).sql(options.statement, dict(options.param)), options
    )


def _save_view(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create or replace a view that persists across sessions."""
    save_view(open_for_sql(warehouse), options.view, options.statement)


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a named report, check or model on the warehouse tables without modifying them."""
    _write_or_show(
        get_named_queries()[options.name](warehouse.spark, warehouse.location), options
    )


def _live(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job to update its table from the source directories."""
    job, schema = _STREAMING_JOBS[options.job]
    spark = warehouse.spark
    max_files = options.files_per_batch
    streams = [
        (
            stream_parquet(spark, path, schema, max_files)
            if schema
            else stream_lines(spark, path, max_files)
        )
        for path in options.sources
    ]
    _write_or_show(
        job(warehouse, reduce(DataFrame.unionByName, streams), options.interval),
        options,
    )


def _print_day_reports(reports: Iterable[days.DayReport]) -> int:
    exit_code = 0
    for report in reports:
        print(report)
        exit_code |= not report.went_well
    return exit_code


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _named_value(text: str) -> tuple[str, object]:
    name_and_type, separator, value = text.partition("=")
    name, _, type_name = name_and_type.partition(":")
    try:
        if separator:
            return name, _PARAMETER_TYPES[type_name or "string"](value)
    except (KeyError, ValueError, ArithmeticError) as error:
        raise argparse.ArgumentTypeError(
            f"{value!r} is no value of type {type_name!r}"
        ) from error
    raise argparse.ArgumentTypeError(f"{text!r} is not NAME[:TYPE]=VALUE")


def _field(text: str) -> Field:
    name_and_type, _, path = text.partition("=")
    name, _, type_name = name_and_type.partition(":")
    try:
        return Field(name, path, type_name or "string")
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    date_spec = {"type": date.fromisoformat, "help": "YYYY-MM-DD"}
    argument_specs = {
        "archive": {"help": "the folder of hourly .json.gz files"},
        "day": date_spec,
        "last_day": {**date_spec, "nargs": "?"},
        "days": {**date_spec, "nargs": "+"},
        "sources": {"nargs": "+", "help": "the folders to read"},
        "statement": {"help": "Spark SQL, with :name for a parameter"},
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "job": {"choices": list(_STREAMING_JOBS)},
        "check": {"choices": ["missing-hours", *_ARCHIVE_CHECKS]},
        "table": {"choices": list(_APPENDED_TABLES)},
        "view": {"help": "lower-case letters, digits and underscores"},
        "--param": {
            "action": "append",
            "default": [],
            "type": _named_value,
            "help": f"NAME[:TYPE]=VALUE, with a type of {', '.join(_PARAMETER_TYPES)}",
        },
        "--field": {
            "action": "append",
            "required": True,
            "type": _field,
            "help": f"NAME[:TYPE]=JSON.PATH, with a type of {', '.join(FIELD_TYPES)}",
        },
        "--rows-suffice": {
            "action": "store_true",
            "help": "for days that import-new has filled",
        },
        "--target-mb": {
            "type": int,
            "default": TARGET_BYTES >> 20,
            "help": "default: %(default)s",
        },
        "--files-per-batch": {"type": int, "help": "by default, all that are new"},
        "--interval": {
            "help": "keep running, with a batch every so often, such as '5 minutes'"
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 20,
            "help": "without --output, the rows to print",
        },
    }
    output_args = ["--output", "--show"]
    commands = {
        "import-day": (_import_day, ["archive", "day"]),
        "import-range": (_import_range, ["archive", "day", "last_day"]),
        "import-new": (_import_new, ["archive", "--files-per-batch"]),
        "reload": (_reload, ["archive", "days"]),
        "append": (_append, ["sources"]),
        "merge": (_merge, ["archive", "days"]),
        "upsert": (_upsert, ["archive", "days"]),
        "backfill": (_backfill, ["archive", "days", "--field"]),
        "validate": (_validate, ["archive", "days"]),
        "inspect": (_inspect, ["check", "archive", "day", "last_day", *output_args]),
        "deduplicate": (_deduplicate, []),
        "compact": (_compact, ["table", "--target-mb"]),
        "summarize": (_summarize, ["days"]),
        "publish": (_publish, ["day", "--rows-suffice"]),
        "refresh": (_refresh, ["archive", *output_args]),
        "sql": (_sql, ["statement", "--param", *output_args]),
        "save-view": (_save_view, ["view", "statement"]),
        "query": (_query, ["name", *output_args]),
        "live": (
            _live,
            ["job", "sources", "--files-per-batch", "--interval", *output_args],
        ),
    }
    parser = argparse.ArgumentParser(prog="forgelens", description=__doc__)
    parser.add_argument(
        "-w", "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--database", default=Warehouse.database, help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
