"""Quarantine individual invalid records so that jobs can continue without them.

Raw lines are written with their source location and reject reason to ``quarantined_lines.parquet``
in the warehouse. It is a regular table, and rerunning a job does not duplicate its lines.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forgelens.operators.decode import check_lines
from forgelens.operators.normalize import (
    RejectReason,
    bad_events,
    check_events,
    rejected_events,
    valid_events,
)
from forgelens.quality.archive import bad_lines
from forgelens.schema import ARCHIVE_LINE, DATE, TEXT, build_schema
from forgelens.scratch import Scratch
from forgelens.sources.archive import archive_day, with_line_numbers
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.table import TableLayout, Table

log = logging.getLogger(__name__)

QUARANTINE = TableLayout(
    name="quarantined_lines",
    columns=build_schema(*ARCHIVE_LINE, reason=TEXT, archive_date=DATE),
    partition_by=("archive_date",),
    sort_by=("file_name", "line_no"),
    derived={"archive_date": archive_day},
)


class Quarantine(Table):
    """Table of invalid lines from imports, or from the streaming job that writes to ``target``.

    A streaming job runs concurrently with other jobs, so it has its own ``<target>_quarantine``
    table.
    """

    def __init__(self, warehouse: Warehouse, target: TableLayout | None = None):
        name = f"{target.name}_quarantine" if target else QUARANTINE.name
        super().__init__(warehouse, replace(QUARANTINE, name=name))

    def take_bad_lines(self, lines: DataFrame) -> None:
        """Validate numbered lines and quarantine the invalid ones."""
        with Scratch(self.spark) as scratch:
            self.insert_missing(scratch.save(bad_lines(lines)))

    def screen(self, lines: DataFrame, scratch: Scratch) -> DataFrame:
        """Quarantine invalid lines and return all checked lines, materialized without raw text.

        Lines from ``read_days`` or ``repartition_lines`` are assigned their ``line_no`` here, which
        avoids a second pass over the text.
        """
        invalid_text = F.when(F.isnotnull("reason"), F.col("line"))
        checked = check_lines(lines).withColumn("line", invalid_text)
        staged, invalid_count = scratch.save_and_count(checked, "reason")
        if "line_no" not in staged.columns:
            staged = with_line_numbers(staged)
        if invalid_count:
            self.insert_missing(bad_events(staged))
        return staged.drop("line")


def flatten_or_quarantine(nested_events: DataFrame, quarantine_dir: str) -> DataFrame:
    """Flatten valid decoded events. Write invalid ones to a new directory and log their counts."""
    observation = Observation()
    counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in RejectReason
    ]
    rejected_events(nested_events).observe(observation, *counts).write.parquet(
        quarantine_dir
    )
    if error_summaries := [
        f"{count} {reason}" for reason, count in observation.get.items() if count
    ]:
        log.warning(
            "Events set aside in %s: %s", quarantine_dir, ", ".join(error_summaries)
        )
    return valid_events(check_events(nested_events))
