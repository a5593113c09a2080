"""Track pushes in each new repository's first hour by joining creation and push events.

Either event may arrive first, with unbounded delay. A stream-stream join would keep every push in
the state store indefinitely, with key skew on busy repositories. Instead, events are stored in a
table partitioned by date, and each batch is joined to the relevant partitions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import has_repo, is_push, is_repo_creation
from forgelens.functions.times import (
    HOUR_SECONDS,
    event_day,
    event_month,
    seconds_between,
    time_slot,
)
from forgelens.operators.joins import join_events
from forgelens.schema import DATE, INT, LONG, TEXT, TIME, build_schema
from forgelens.streaming.runner import MicroBatch, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.partitions import Partitions
from forgelens.warehouse.table import TableLayout, Table

_EVENT = build_schema(
    id=TEXT, created_at=TIME, type=TEXT, actor_id=LONG, repo_id=LONG, commit_amount=INT
)
_PAIR = build_schema(
    repo_id=LONG,
    create_event_id=TEXT,
    push_event_id=TEXT,
    creator_id=LONG,
    pusher_id=LONG,
    seconds_after=LONG,
    commit_amount=INT,
)

CREATIONS_AND_PUSHES = TableLayout(
    name="live_creations_and_pushes",
    columns=build_schema(*_EVENT, batch=LONG, events_date=DATE),
    partition_by=("events_date",),
    derived={"events_date": event_day},
)

FIRST_HOUR_PUSHES = TableLayout(
    name="live_first_hour_pushes",
    columns=build_schema(*_PAIR, batch=LONG, event_month=INT),
    partition_by=("event_month",),
    sort_by=("repo_id",),
)


def track_first_hour_pushes(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> DataFrame:
    """Match each creation to pushes 0 to 3,600 seconds later, and append each pair exactly once.

    Duplicate events each produce their own pairs.
    """
    history_table = Table(warehouse, CREATIONS_AND_PUSHES).for_writing()
    pairs_table = Table(warehouse, FIRST_HOUR_PUSHES).for_writing()

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.scratch.save(batch.rows)
        partitions = batch.add_to(history_table, new_events)
        prior_events = (
            history_table.read(_with_adjacent_days(partitions))
            .filter(~batch.added())
            .select(*new_events.columns)
        )
        pairs = _join_creations_to_pushes(
            creations=new_events, pushes=prior_events.unionByName(new_events)
        ).unionByName(
            _join_creations_to_pushes(creations=prior_events, pushes=new_events)
        )
        batch.add_to(pairs_table, batch.scratch.save(pairs))

    input_stream = events.filter(has_repo() & (is_push() | is_repo_creation())).select(
        *_EVENT.names
    )
    for_each_batch(input_stream, pairs_table, process_batch, interval)
    return pairs_table.read().select(*_PAIR.names)


def _with_adjacent_days(partitions: Partitions) -> Partitions:
    """Add the previous and next date partitions, since a one-hour window can span midnight."""
    dates = [date.fromisoformat(partition["events_date"]) for partition in partitions]
    return Partitions.having(
        "events_date",
        (day + timedelta(days=offset) for day in dates for offset in (-1, 0, 1)),
    )


def _join_creations_to_pushes(creations: DataFrame, pushes: DataFrame) -> DataFrame:
    """Filter each input to its event type and join creations to their first-hour pushes.

    The join key includes an hour bucket, limiting candidates to the creation's hour and the next.
    """
    hour = time_slot("created_at", HOUR_SECONDS)
    creations = creations.filter(~is_push()).select(
        "repo_id",
        F.explode(F.array(hour, hour + 1)).alias("hour"),
        F.col("id").alias("create_event_id"),
        F.col("actor_id").alias("creator_id"),
        F.col("created_at").alias("repo_created_at"),
    )
    pushes = pushes.filter(is_push()).withColumn("hour", hour)
    seconds_after = seconds_between("repo_created_at", "created_at")
    return (
        join_events(pushes, creations, ["repo_id", "hour"])
        .filter(seconds_after.between(0, HOUR_SECONDS))
        .select(
            "repo_id",
            "create_event_id",
            F.col("id").alias("push_event_id"),
            "creator_id",
            F.col("actor_id").alias("pusher_id"),
            seconds_after.alias("seconds_after"),
            "commit_amount",
            event_month().alias("event_month"),
        )
    )
