"""Streaming daily commit metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import event_month
from forgelens.operators.normalize import check_events, rejected_events, valid_events
from forgelens.plans.metrics import commits_per_actor_day, multi_commit_days
from forgelens.schema import DATE, INT, LONG, build_schema
from forgelens.streaming.runner import MicroBatch, appending_to, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.table import TableLayout, Table

# Deltas to the daily count: +1 for an actor's first event of the day, -1 for their first commit.
ZERO_COMMIT_STEPS = TableLayout(
    name="live_zero_commit_steps",
    columns=build_schema(actor_id=LONG, step=INT, events_date=DATE),
    partition_by=("events_date",),
    sort_by=("actor_id",),
)

ZERO_COMMIT_DASHBOARD = TableLayout(
    name="live_zero_commit_devs",
    columns=build_schema(dev_number=LONG, events_date=DATE, event_month=INT),
    partition_by=("event_month",),
    sort_by=("events_date",),
    derived={"event_month": lambda: event_month("events_date")},
)

DAILY_COMMITS = TableLayout(
    name="live_daily_commits",
    columns=build_schema(actor_id=LONG, daily_commits=LONG, events_date=DATE),
    partition_by=("events_date",),
    sort_by=("actor_id",),
)

EVENT_QUARANTINE = "quarantined_events"


def track_zero_commit_devs(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain the daily count of active developers with no commits. Late commits can lower it.

    Each +1 or -1 delta is stored once, so the daily count is a sum and replays are idempotent.
    """
    deltas_table = Table(warehouse, ZERO_COMMIT_STEPS).for_writing()
    dashboard_table = Table(warehouse, ZERO_COMMIT_DASHBOARD).for_writing()

    def process_batch(batch: MicroBatch) -> None:
        actor_days = batch.scratch.save(commits_per_actor_day(batch.rows))
        deltas = F.when(F.col("daily_commits") > 0, F.lit([1, -1])).otherwise(
            F.lit([1])
        )
        affected_partitions = deltas_table.insert_missing(
            actor_days.withColumn("step", F.explode(deltas))
        )
        counts = batch.scratch.save(
            deltas_table.read(affected_partitions)
            .groupBy("events_date")
            .agg(F.sum("step").alias("dev_number"))
        )
        has_devs = F.col("dev_number") > 0
        dashboard_table.upsert(
            counts.filter(has_devs), ["events_date"], remove=counts.filter(~has_devs)
        )

    input_stream = events.select("created_at", "actor_id", "commit_amount")
    for_each_batch(input_stream, dashboard_table, process_batch, interval)
    return dashboard_table.rows()


def track_daily_commits(
    warehouse: Warehouse, nested_events: DataFrame, interval: str | None = None
) -> DataFrame:
    """Track developer-days with more than one pushed commit from a stream of nested events.

    Invalid events are written unchanged to ``quarantined_events.parquet`` with a rejection reason.
    """
    commits_table = Table(warehouse, DAILY_COMMITS).for_writing()
    rejected = rejected_events(nested_events)
    totals = multi_commit_days(valid_events(check_events(nested_events)))

    def process_batch(batch: MicroBatch) -> None:
        commits_table.upsert(
            batch.scratch.save(batch.rows), ["events_date", "actor_id"]
        )

    with appending_to(rejected, warehouse.path_of(EVENT_QUARANTINE), interval):
        for_each_batch(totals, commits_table, process_batch, interval)
    return commits_table.read().select(*totals.columns)
