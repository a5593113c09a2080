"""Batch imports by archive day, where a single invalid event rejects the whole day.

Days are processed in groups. Each group is parsed together, and its flattened rows, which are much
smaller than the raw text, are materialized, validated per day and written in one job. An
interruption or unreadable file therefore loses at most one group's work. Every day's outcome is
recorded (see ``ingest.runs``).
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.ingest.hours import build_import_progress
from forgelens.ingest.runs import ImportRuns, RunState
from forgelens.operators.calendars import date_range
from forgelens.operators.decode import check_lines
from forgelens.operators.normalize import check_events
from forgelens.schema import STORED_EVENT
from forgelens.scratch import Scratch
from forgelens.sources.archive import (
    HourlyFile,
    UnreadableFileError,
    archive_day,
    list_files,
    naming_unreadable_file,
    read_files,
)
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable

log = logging.getLogger(__name__)

_WriteFn = Callable[[DataFrame, Collection[date]], None]


class Status(StrEnum):
    """Import status of an archive day."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    FAILED = "failed"
    NO_FILES = "no_files"


@dataclass(frozen=True)
class DayReport:
    """Import result for one day: the number of events stored, or error counts by reason."""

    day: date
    status: Status
    events: int = 0
    problems: Mapping[str, int] = field(default_factory=dict)

    @property
    def went_well(self) -> bool:
        """Whether the day was loaded or skipped."""
        return self.status in (Status.LOADED, Status.SKIPPED)

    def __str__(self) -> str:
        error_summary = "".join(
            f", {count} {reason}" for reason, count in sorted(self.problems.items())
        )
        return f"{self.day} {self.status}: {self.events} events stored{error_summary}"


class DayRefused(Exception):
    """Raised when a day is not imported. No rows were written, so it is safe to retry."""

    def __init__(self, report: DayReport):
        super().__init__(str(report))
        self.report = report


def import_day(warehouse: Warehouse, archive: str, day: date) -> DayReport:
    """Run the daily import, appending one day's hourly files to the event table.

    Raises ``DayRefused`` if the day has an invalid line or no files. Importing a day twice
    duplicates its rows; ``import_range`` and ``reload_days`` are the idempotent alternatives.
    """
    table = EventTable(warehouse).for_writing()
    (report,) = _log_reports(_load_files(table, archive, [day]))
    if report.status is not Status.LOADED:
        raise DayRefused(report)
    return report


def import_range(
    warehouse: Warehouse, archive: str, first_day: date, last_day: date | None = None
) -> list[DayReport]:
    """Import the days in a range (one day by default) that have no rows in the table yet.

    A day that fails or has no files does not block the others. A rerun, even after an
    interruption, resumes with the days that are still missing.
    """
    table = EventTable(warehouse).for_writing()
    days = set(date_range(first_day, last_day or first_day))
    loaded = table.loaded_days()
    skipped = [DayReport(day, Status.SKIPPED) for day in days & loaded]
    return _log_reports(skipped + _load_files(table, archive, days - loaded))


def reload_days(
    warehouse: Warehouse, archive: str, days: Iterable[date]
) -> list[DayReport]:
    """Overwrite the given days with the current contents of the archive.

    A day that fails or has no files keeps its rows, and no other day's files are touched.
    """
    table = EventTable(warehouse).for_writing()
    return _log_reports(_load_files(table, archive, set(days), replace=True))


def append_batches(warehouse: Warehouse, nested_events: DataFrame) -> list[DayReport]:
    """Append decoded, nested events, treating each ``archive_date`` as one batch.

    Does not deduplicate: duplicate events and previously loaded days are appended too.
    """
    table = EventTable(warehouse).for_writing()
    checked = check_events(nested_events).withColumnRenamed("archive_date", "load_date")
    days = [day for (day,) in nested_events.select("archive_date").distinct().collect()]
    load_fn = partial(_write_valid_days, checked, days, table.append_days)
    return _log_reports(_load_with_run_tracking(table, days, load_fn))


def _load_files(
    table: EventTable, archive: str, days: Collection[date], replace: bool = False
) -> list[DayReport]:
    days, files, reports = sorted(days), list_files(table.spark, archive, days), []
    group_size = _get_days_per_group(table.spark)
    for start in range(0, len(days), group_size):
        group = days[start : start + group_size]
        group_files = [file for file in files if file.day in group]
        reports += _load_with_run_tracking(
            table, group, partial(_load_group, table, group, group_files, replace)
        )
    return reports


def _get_days_per_group(spark: SparkSession) -> int:
    """Return enough days to give each core two hourly files, with a minimum of 16."""
    return max(16, spark.sparkContext.defaultParallelism // 12)


def _load_with_run_tracking(
    table: EventTable, days: Collection[date], load_fn: Callable[[], list[DayReport]]
) -> list[DayReport]:
    runs = ImportRuns(table)
    state_by_success = {True: RunState.SUCCESS, False: RunState.FAILED}
    run_id = runs.begin(days)
    reports = load_fn()
    runs.end(
        run_id, {report.day: state_by_success[report.went_well] for report in reports}
    )
    return reports


def _load_group(
    table: EventTable, days: Collection[date], files: list[HourlyFile], replace: bool
) -> list[DayReport]:
    def write_days(events: DataFrame, valid_days: Collection[date]) -> None:
        valid_files = [file for file in files if file.day in valid_days]
        if replace:
            table.replace_days(
                events,
                valid_days,
                build_import_progress(table, valid_files, valid_days),
            )
        else:
            table.append_days(
                events, valid_days, build_import_progress(table, valid_files)
            )

    pending_days = {file.day for file in files}
    reports = [DayReport(day, Status.NO_FILES) for day in set(days) - pending_days]
    while pending_days:
        try:
            lines = read_files(
                table.spark, [file for file in files if file.day in pending_days]
            )
            checked = check_lines(lines).withColumn("load_date", archive_day())
            with naming_unreadable_file():
                return reports + _write_valid_days(checked, pending_days, write_days)
        except UnreadableFileError as error:
            pending_days.remove(error.day)
            reports.append(
                DayReport(error.day, Status.FAILED, problems={str(error): 1})
            )
    return reports


def _write_valid_days(
    checked: DataFrame, days: Iterable[date], store: _WriteFn
) -> list[DayReport]:
    """Write the days with no invalid events. All ``days`` get a report, even empty ones."""
    with Scratch(checked.sparkSession) as scratch:
        staged = scratch.save(checked.select(*STORED_EVENT.names, "reason"))
        counts_by_day = defaultdict(Counter, {day: Counter() for day in days})
        for day, reason, count in (
            staged.groupBy("load_date", "reason").count().collect()
        ):
            counts_by_day[day][reason] = count
        reports = [
            _build_day_report(day, reason_counts)
            for day, reason_counts in counts_by_day.items()
        ]
        if valid_days := [
            report.day for report in reports if report.status is Status.LOADED
        ]:
            store(staged.filter(F.col("load_date").isin(valid_days)), valid_days)
    return reports


def _build_day_report(day: date, reason_counts: Counter) -> DayReport:
    if error_counts := {
        reason: count for reason, count in reason_counts.items() if reason
    }:
        return DayReport(day, Status.FAILED, problems=error_counts)
    return DayReport(day, Status.LOADED, events=reason_counts.total())


def _log_reports(reports: Iterable[DayReport]) -> list[DayReport]:
    sorted_reports = sorted(reports, key=lambda report: report.day)
    for report in sorted_reports:
        log.log(logging.INFO if report.went_well else logging.WARNING, "%s", report)
    return sorted_reports
