"""Persist each day's import run history and publish metrics only after a successful import."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.sources.files import Folder
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable
from forgelens.warehouse.views import (
    DayNotLoaded,
    publish_views_if_imported,
    publish_views,
)


class RunState(StrEnum):
    """State of a day's latest import. An interrupted run remains ``UNFINISHED``."""

    NONE = "none"
    UNFINISHED = "unfinished"
    FAILED = "failed"
    SUCCESS = "success"


class ImportRuns:
    """Import run log, stored as numbered files in the event table's directory.

    Each file holds the states of a group of days. A run writes one file when it starts and a
    second, which supersedes the first, when it ends.
    """

    def __init__(self, table: EventTable):
        self._folder = Folder(table.spark, table.control_path("runs"))

    def begin(self, days: Iterable[date]) -> int:
        """Record the start of an import for ``days`` and return the run id to pass to ``end``."""
        run_id = int((self._folder.last_name("[0-9]*") or "0").partition(".")[0]) + 1
        self._write(f"{run_id:09d}.begun", dict.fromkeys(days, RunState.UNFINISHED))
        return run_id

    def end(self, run_id: int, outcomes: Mapping[date, RunState]) -> None:
        """Record the final state of each day in the run."""
        self._write(f"{run_id:09d}.ended", outcomes)

    def newest_first(self) -> Iterator[tuple[date, RunState]]:
        """Yield ``(day, state)`` for every run, newest first. Files are read lazily."""
        latest_file_by_run = {
            name.partition(".")[0]: name
            for name in sorted(self._folder.sizes("[0-9]*"))
        }
        for name in reversed(latest_file_by_run.values()):
            for day, state in json.loads(self._folder.read_text(name)).items():
                yield date.fromisoformat(day), RunState(state)

    def _write(self, name: str, states: Mapping[date, RunState]) -> None:
        self._folder.write_text(
            name, json.dumps({str(day): states[day] for day in states})
        )


def publish_after_import(
    warehouse: Warehouse, day: date, skip_run_check: bool = False
) -> None:
    """Publish the metrics if the day's latest import succeeded, or raise ``DayNotLoaded``.

    Hourly imports and merges do not record runs. For tables loaded that way, set ``skip_run_check``
    to require only that the day has rows. A day with an in-progress or interrupted write is always
    rejected.
    """
    table = EventTable(warehouse)
    if any(partition["load_date"] == str(day) for partition in table.unsettled()):
        raise DayNotLoaded(f"A write to {day} is not finished; nothing was published.")
    states = (
        state for run_day, state in ImportRuns(table).newest_first() if run_day == day
    )
    if skip_run_check:
        publish_views_if_imported(warehouse, day)
    elif (state := next(states, RunState.NONE)) is RunState.SUCCESS:
        publish_views(warehouse)
    else:
        raise DayNotLoaded(
            f"The latest import of {day} is: {state}; nothing was published."
        )


def import_status(warehouse: Warehouse) -> DataFrame:
    """Return run statistics, row count and ``may_publish`` for each day with runs or rows."""
    table = EventTable(warehouse)
    states_by_day = defaultdict(list)
    for day, state in ImportRuns(table).newest_first():
        states_by_day[day].append(state)
    run_stats = warehouse.spark.createDataFrame(
        [
            (day, len(states), states.count(RunState.FAILED), states[0].value)
            for day, states in states_by_day.items()
        ],
        "load_date date, run_count long, failed_runs long, run_state string",
    )
    row_counts = (
        table.read().groupBy("load_date").agg(F.count("*").alias("stored_rows"))
    )
    joined = (
        run_stats.join(row_counts, "load_date", "full")
        .fillna(0)
        .fillna(RunState.NONE.value)
    )
    return joined.withColumn(
        "may_publish", F.col("run_state") == RunState.SUCCESS.value
    )
