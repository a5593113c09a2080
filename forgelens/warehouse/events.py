"""The event table, partitioned by event month with each file sorted by id.

Each month is subpartitioned by archive date. A day's archive may contain events from other days
and months, so this is needed to overwrite one load without affecting the others.
"""

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import event_month
from forgelens.operators.joins import join_events
from forgelens.operators.normalize import is_in_range
from forgelens.operators.ranking import first_per_group
from forgelens.schema import (
    DATE,
    FLAT_COLUMNS,
    FLAT_EVENT,
    INT,
    STORED_EVENT,
    TIME,
    build_schema,
)
from forgelens.scratch import Scratch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.partitions import Partitions
from forgelens.warehouse.table import TableLayout, Table

EVENTS = TableLayout(
    name="archive_events",
    columns=build_schema(*FLAT_EVENT, event_month=INT, load_date=DATE),
    partition_by=("event_month", "load_date"),
    sort_by=("id",),
    derived={"event_month": event_month},
)


class EventTable(Table):
    """The target of the imports and the source for all metrics. May contain duplicate ids."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, EVENTS)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema, and make the write fail on nulls or out-of-range numbers.

        Parquet does not enforce these constraints.
        """
        is_valid = reduce(and_, map(F.isnotnull, STORED_EVENT.names)) & is_in_range()
        row_json = F.to_json(
            F.struct(*STORED_EVENT.names), {"ignoreNullFields": "false"}
        )
        error = F.raise_error(
            F.concat(F.lit("Not fit for the event table: "), row_json)
        )
        return (
            super()
            .conform(rows)
            .withColumn("id", F.when(is_valid, F.col("id")).otherwise(error))
        )

    def listing(self) -> DataFrame:
        """Return all rows with the flat columns, ``load_date``, ``event_month`` and any added columns."""
        return self.read().select(
            *STORED_EVENT.names, "event_month", *self.layout.added
        )

    def scan(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return the flat events in an inclusive range of event dates, regardless of load date.

        Filtering on ``created_at`` does not prune partitions, so each bound also filters on month.
        """
        events = self.read()
        created_at = F.col("created_at")
        month = F.col("event_month")
        if first_day:
            start = F.lit(first_day)
            events = events.filter(
                (month >= event_month(start)) & (created_at >= start.cast(TIME))
            )
        if last_day:
            end = F.lit(last_day + timedelta(days=1)).cast(TIME)
            events = events.filter(
                (month <= event_month(F.lit(last_day))) & (created_at < end)
            )
        return events.select(*FLAT_COLUMNS)

    def loaded_days(self) -> set[date]:
        """Return the archive dates that have data, using only partition metadata."""
        return {
            date.fromisoformat(partition["load_date"])
            for partition in self._declared_partitions()
        }

    def append_days(
        self,
        events: DataFrame,
        load_dates: Collection[date],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append events for the given archive dates, without rewriting existing data."""
        self.append(events, Partitions.having("load_date", load_dates), progress)

    def replace_days(
        self,
        events: DataFrame,
        load_dates: Collection[date],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given archive dates with ``events``, across all event months."""
        self.replace(events, Partitions.having("load_date", load_dates), progress)

    def with_ids_of(self, events: DataFrame) -> DataFrame:
        """Return the stored rows whose id appears in ``events``.

        Files are sorted by id and ids increase over time, so filtering on the id range lets
        Parquet skip most of the table using min/max statistics.
        """
        min_id, max_id = events.agg(F.min("id"), F.max("id")).first()
        candidates = self.read().filter(F.col("id").between(min_id, max_id))
        return join_events(candidates, events.select("id"), ["id"], "left_semi")

    def replace_ids(self, events: DataFrame, existing: DataFrame | None = None) -> None:
        """Upsert ``events`` (one per id), replacing all rows with the same id in any partition.

        Only partitions that gain or lose rows are rewritten. If the rows being replaced are
        already available, pass them as ``existing`` to skip the lookup.
        """
        incoming = self.conform(events)
        superseded = self.with_ids_of(events) if existing is None else existing
        if partitions := self.partitions_of(superseded.unionByName(incoming)):
            unchanged = join_events(
                self.read(partitions), events.select("id"), ["id"], "left_anti"
            )
            self.replace(unchanged.unionByName(incoming), partitions)

    def deduplicate(self) -> None:
        """Keep one row per id from its earliest load, breaking ties by greatest column values."""
        events = self.read()
        duplicate_ids = (
            events.groupBy("id").count().filter(F.col("count") > 1).select("id")
        )
        order_by = [
            "load_date",
            *(F.desc(name) for name in FLAT_COLUMNS if name != "id"),
        ]
        with Scratch(self.spark) as scratch:
            duplicates = join_events(
                events, scratch.save(duplicate_ids), ["id"], "left_semi"
            )
            versions = scratch.save(duplicates.distinct())
            self.replace_ids(
                scratch.save(first_per_group(versions, ["id"], order_by)), versions
            )

    def describe_months(self) -> DataFrame:
        """Return each month's id range and counts of rows, distinct ids, load dates and commits."""
        events = self.read()
        id_stats = (
            events.select("event_month", "id")
            .distinct()
            .groupBy("event_month")
            .agg(
                F.count("*").alias("distinct_ids"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
        )
        load_stats = events.groupBy("event_month").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("load_date").alias("load_days"),
            F.sum("commit_amount").alias("commit_total"),
        )
        return load_stats.join(id_stats, "event_month").select(
            "event_month",
            "row_count",
            *id_stats.columns[1:],
            "load_days",
            "commit_total",
        )
