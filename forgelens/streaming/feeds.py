"""Streaming tables built directly from the hourly archive files. Each quarantines invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import event_day, event_month, hour_start
from forgelens.ingest.quarantine import Quarantine
from forgelens.operators.normalize import valid_events
from forgelens.schema import (
    DATE,
    FLAT_COLUMNS,
    FLAT_EVENT,
    INT,
    LONG,
    TEXT,
    TIME,
    build_schema,
)
from forgelens.sources.archive import repartition_lines
from forgelens.streaming.runner import MicroBatch, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.table import TableLayout, Table

EVENT_FEED = TableLayout(
    name="live_event_feed",
    columns=build_schema(*FLAT_EVENT, events_date=DATE),
    partition_by=("events_date",),
    sort_by=("id",),
    derived={"events_date": event_day},
)

_HOURLY_SUMS = build_schema(
    hour_start=TIME, type=TEXT, event_count=LONG, commit_total=LONG
)

# Partial hourly aggregates per batch and actor.
HOURLY_ADDITIONS = TableLayout(
    name="live_hourly_additions",
    columns=build_schema(*_HOURLY_SUMS, actor_id=LONG, batch=LONG, events_date=DATE),
    partition_by=("events_date",),
    sort_by=("hour_start",),
    derived={"events_date": lambda: event_day("hour_start")},
)

HOURLY_ACTIVITY = TableLayout(
    name="live_hourly_activity",
    columns=build_schema(*_HOURLY_SUMS, actor_count=LONG, event_month=INT),
    partition_by=("event_month",),
    sort_by=("hour_start", "type"),
    derived={"event_month": lambda: event_month("hour_start")},
)


def track_distinct_events(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> DataFrame:
    """Append each version of an event exactly once, even with duplicate or late delivery.

    Duplicates share a timestamp, so each batch is deduplicated against only the matching date
    partitions. Reading the feed table itself avoids keeping a second copy in a state store.
    """
    feed_table = Table(warehouse, EVENT_FEED).for_writing()
    quarantine = Quarantine(warehouse, EVENT_FEED).for_writing()

    def process_batch(batch: MicroBatch) -> None:
        feed_table.insert_missing(
            _extract_valid_events(batch, quarantine).select(*FLAT_COLUMNS).distinct()
        )

    for_each_batch(lines, feed_table, process_batch, interval)
    return feed_table.rows()


def track_hourly_activity(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain event, commit and exact distinct developer counts by event type and event hour."""
    partials_table = Table(warehouse, HOURLY_ADDITIONS).for_writing()
    activity_table = Table(warehouse, HOURLY_ACTIVITY).for_writing()
    quarantine = Quarantine(warehouse, HOURLY_ACTIVITY).for_writing()
    group_keys = ["hour_start", "type"]

    def process_batch(batch: MicroBatch) -> None:
        batch_counts = (
            _extract_valid_events(batch, quarantine)
            .groupBy(hour_start().alias("hour_start"), "type", "actor_id")
            .agg(
                F.count("*").alias("event_count"),
                F.sum("commit_amount").alias("commit_total"),
            )
        )
        affected_partitions = batch.add_to(partials_table, batch_counts)
        totals = (
            partials_table.read(affected_partitions)
            .groupBy(*group_keys)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("commit_total").alias("commit_total"),
                F.count_distinct("actor_id").alias("actor_count"),
                F.max("batch").alias("batch"),
            )
        )
        activity_table.upsert(
            batch.scratch.save(totals.filter(batch.added())), group_keys
        )

    for_each_batch(lines, activity_table, process_batch, interval)
    return activity_table.rows()


def _extract_valid_events(batch: MicroBatch, quarantine: Quarantine) -> DataFrame:
    return valid_events(quarantine.screen(repartition_lines(batch.rows), batch.scratch))
