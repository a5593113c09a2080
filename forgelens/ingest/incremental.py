"""Keep the event table current as hourly files land, importing each file exactly once."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import functions as F

from forgelens.ingest.hours import get_pending_files, build_import_progress
from forgelens.ingest.quarantine import Quarantine
from forgelens.scratch import Scratch
from forgelens.sources.archive import (
    HourlyFile,
    UnreadableFileError,
    archive_day,
    day_of,
    list_files,
    naming_unreadable_file,
    read_files,
    stream_file_names,
)
from forgelens.streaming.runner import MicroBatch, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable

log = logging.getLogger(__name__)

_UNREADABLE_FILES_KEY = "unreadable_files"


@dataclass(frozen=True, order=True)
class FileReport:
    """Total and invalid line counts for an hourly file. One invalid line rejects the whole file."""

    file_name: str
    lines: int = 0
    bad_lines: int = 0
    unreadable: bool = False

    @property
    def refused(self) -> bool:
        """Whether the file was rejected, so that none of its events were written."""
        return self.unreadable or self.bad_lines > 0

    def __str__(self) -> str:
        if self.unreadable:
            return f"{self.file_name} cannot be unpacked; the next run tries it again"
        if self.refused:
            return f"{self.file_name} refused: {self.bad_lines} of {self.lines} lines are bad"
        return f"{self.file_name} loaded: {self.lines} events stored"


def import_new_files(
    warehouse: Warehouse, archive: str, files_per_batch: int | None = None
) -> list[FileReport]:
    """Import all files not seen by an earlier run, then stop and return a report for each.

    Each batch is a single append that records its files and rewrites no data. Files recorded by any
    import are skipped, so replays and reloads do not create duplicates. Invalid lines from rejected
    files are quarantined; use ``reload_days`` to import such a file once it is fixed. A file that
    cannot be decompressed does not block the others and is retried on every run.
    """
    spark = warehouse.spark
    table = EventTable(warehouse).for_writing()
    quarantine = Quarantine(warehouse).for_writing()
    reports: set[FileReport] = set()

    def import_by_name(file_names: Collection[str]) -> None:
        # The stream skips zero-byte files, so import them with the other files from the same day.
        day_files = (
            list_files(spark, archive, set(map(day_of, file_names)))
            if file_names
            else []
        )
        files = [file for file in day_files if file.name in file_names or not file.size]
        reports.update(
            _import_files(table, quarantine, get_pending_files(table, files))
        )

    def process_batch(batch: MicroBatch) -> None:
        import_by_name({name for (name,) in batch.rows.collect()})

    import_by_name(table.progress().get(_UNREADABLE_FILES_KEY, []))
    for_each_batch(
        stream_file_names(spark, archive, files_per_batch), table, process_batch
    )
    return sorted(reports)


def _import_files(
    table: EventTable, quarantine: Quarantine, files: list[HourlyFile]
) -> list[FileReport]:
    reports = []
    while files:
        try:
            with naming_unreadable_file():
                reports += _write_valid_files(table, quarantine, files)
            break
        except UnreadableFileError as error:
            files = [file for file in files if file.name != error.file_name]
            reports.append(FileReport(error.file_name, unreadable=True))
            files_to_retry = table.progress().get(_UNREADABLE_FILES_KEY, [])
            if error.file_name not in files_to_retry:
                table.note({_UNREADABLE_FILES_KEY: [*files_to_retry, error.file_name]})
    for report in reports:
        log.log(logging.WARNING if report.refused else logging.INFO, "%s", report)
    return reports


def _write_valid_files(
    table: EventTable, quarantine: Quarantine, files: list[HourlyFile]
) -> list[FileReport]:
    with Scratch(table.spark) as scratch:
        checked = quarantine.screen(read_files(table.spark, files), scratch)
        counts = (
            checked.groupBy("file_name").agg(F.count("*"), F.count("reason")).collect()
        )
        reports = {file.name: FileReport(file.name) for file in files}
        reports |= {row.file_name: FileReport(*row) for row in counts}

        valid_files = [file for file in files if not reports[file.name].refused]
        events = checked.filter(
            F.col("file_name").isin([file.name for file in valid_files])
        )
        files_to_retry = [
            name
            for name in table.progress().get(_UNREADABLE_FILES_KEY, [])
            if name not in reports
        ]
        table.append_days(
            events.withColumn("load_date", archive_day()),
            {file.day for file in valid_files},
            {
                **build_import_progress(table, valid_files),
                _UNREADABLE_FILES_KEY: files_to_retry,
            },
        )
    return list(reports.values())
