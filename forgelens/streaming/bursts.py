"""Streaming alerts for push bursts, which indicate automation that distorts the commit metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import event_month, slot_start, time_slot
from forgelens.plans.metrics import pushes
from forgelens.schema import DATE, INT, LONG, TIME, build_schema
from forgelens.streaming.runner import MicroBatch, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.table import TableLayout, Table

BURST_PUSHES = 10

# Slide interval. Each sliding window spans two slots.
SLOT_SECONDS = 300

_SUMS = build_schema(push_count=LONG, commit_total=LONG)

# Partial aggregates per batch, actor and time slot.
PUSH_SLOTS = TableLayout(
    name="live_push_slots",
    columns=build_schema(
        *_SUMS, actor_id=LONG, slot=LONG, batch=LONG, events_date=DATE
    ),
    partition_by=("events_date",),
    sort_by=("slot",),
    derived={"events_date": lambda: _slot_date(F.col("slot"))},
)

PUSH_BURSTS = TableLayout(
    name="live_push_bursts",
    columns=build_schema(
        *build_schema(actor_id=LONG, window_start=TIME), *_SUMS, event_month=INT
    ),
    partition_by=("event_month",),
    sort_by=("window_start", "actor_id"),
    derived={"event_month": lambda: event_month("window_start")},
)


def track_push_bursts(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> DataFrame:
    """Upsert an alert for each actor and sliding ten-minute window with at least ten pushes.

    Each batch appends its five-minute counts, then recomputes the affected windows from their
    date partitions.
    """
    slots_table = Table(warehouse, PUSH_SLOTS).for_writing()
    alerts_table = Table(warehouse, PUSH_BURSTS).for_writing()

    def process_batch(batch: MicroBatch) -> None:
        batch_counts = batch.scratch.save(
            batch.rows.groupBy(
                "actor_id", time_slot("created_at", SLOT_SECONDS).alias("slot")
            ).agg(
                F.count("*").alias("push_count"),
                F.sum("commit_amount").alias("commit_total"),
            )
        )
        batch.add_to(slots_table, batch_counts)
        window_dates = F.explode(
            F.array(_slot_date(F.col("slot") - 1), _slot_date(F.col("slot") + 1))
        )
        stored_counts = slots_table.read(
            slots_table.partitions_of(
                batch_counts.select(window_dates.alias("events_date"))
            )
        )
        bursts = (
            _explode_windows(stored_counts)
            .join(_explode_windows(batch_counts), ["actor_id", "window"], "left_semi")
            .groupBy("actor_id", "window")
            .agg(*(F.sum(name).alias(name) for name in _SUMS.names))
            .filter(F.col("push_count") >= BURST_PUSHES)
            .withColumn("window_start", slot_start("window", SLOT_SECONDS))
        )
        alerts_table.upsert(batch.scratch.save(bursts), ["actor_id", "window_start"])

    input_stream = pushes(events).select("actor_id", "created_at", "commit_amount")
    for_each_batch(input_stream, alerts_table, process_batch, interval)
    return alerts_table.rows()


def _slot_date(slot: Column) -> Column:
    return slot_start(slot, SLOT_SECONDS).cast(DATE)


def _explode_windows(counts: DataFrame) -> DataFrame:
    return counts.withColumn("window", F.explode(F.array(F.col("slot") - 1, "slot")))
