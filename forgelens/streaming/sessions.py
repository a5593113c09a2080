"""Streaming sessionization of developer activity. Late events may extend or merge sessions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.events import has_actor
from forgelens.functions.times import event_day, seconds_between, time_slot
from forgelens.schema import DATE, INT, LONG, TIME, build_schema
from forgelens.streaming.runner import MicroBatch, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.table import TableLayout, Table

# Inclusive: a gap of exactly this length does not start a new session.
SESSION_GAP_SECONDS = 1_800

# Sessions in a partition start at most `days_back` days (usually 1) before their end date.
SESSIONS = TableLayout(
    name="live_actor_sessions",
    columns=build_schema(
        actor_id=LONG,
        session_start=TIME,
        session_end=TIME,
        event_count=LONG,
        commit_total=LONG,
        end_date=DATE,
        days_back=INT,
    ),
    partition_by=("end_date", "days_back"),
    sort_by=("actor_id", "session_start"),
    derived={
        "end_date": lambda: event_day("session_end"),
        "days_back": lambda: F.greatest(
            F.datediff("session_end", "session_start"), F.lit(1)
        ),
    },
)


def track_actor_sessions(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain one row per open or closed session of each known actor, deleting superseded rows.

    Spark's built-in session windows cannot do this: without a watermark they re-emit every session
    in every batch.
    """
    sessions_table = Table(warehouse, SESSIONS).for_writing()

    def process_batch(batch: MicroBatch) -> None:
        partial_sessions = batch.scratch.save(_build_partial_sessions(batch.rows))
        segments = partial_sessions.withColumn("is_new", F.lit(True)).unionByName(
            _find_candidate_sessions(sessions_table, partial_sessions).withColumn(
                "is_new", F.lit(False)
            )
        )
        affected_segments = batch.scratch.save(_assign_changed_sessions(segments))
        sessions_table.upsert(
            affected_segments.groupBy("actor_id", "session").agg(
                *_session_aggregates()
            ),
            ["actor_id", "session_end"],
            remove=affected_segments.filter(~F.col("is_new")),
            progress=batch.receipt,
        )

    input_stream = events.filter(has_actor()).select(
        "actor_id", "created_at", "commit_amount"
    )
    for_each_batch(input_stream, sessions_table, process_batch, interval)
    return sessions_table.rows()


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each actor's events into time slots the length of the session gap.

    Events in one slot always share a session. This leaves at most 48 rows per actor and day for
    the downstream window functions.
    """
    return (
        events.groupBy(
            "actor_id", time_slot("created_at", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("event_count"),
            F.sum("commit_amount").alias("commit_total"),
        )
        .drop("slot")
    )


def _find_candidate_sessions(
    sessions_table: Table, partial_sessions: DataFrame
) -> DataFrame:
    """Return stored sessions that could merge with the partial sessions, by actor and date."""
    gap = F.lit(timedelta(seconds=SESSION_GAP_SECONDS))
    date_bounds = map(
        event_day, (F.col("session_start") - gap, F.col("session_end") + gap)
    )
    days = [
        day
        for (day,) in partial_sessions.select(F.explode(F.array(*date_bounds)))
        .distinct()
        .collect()
    ]

    def overlaps_batch_dates(partition: dict[str, str]) -> bool:
        end_date = date.fromisoformat(partition["end_date"])
        days_back = int(partition["days_back"])
        return any(0 <= (end_date - day).days <= days_back for day in days)

    candidates = sessions_table.read(
        sessions_table.partitions_where(overlaps_batch_dates)
    ).drop(*SESSIONS.derived)
    return candidates.join(
        partial_sessions.select("actor_id").distinct(), "actor_id", "left_semi"
    )


def _assign_changed_sessions(segments: DataFrame) -> DataFrame:
    """Assign each segment a ``session`` number, and keep sessions that contain a new segment."""
    actor_window = Window.partitionBy("actor_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = seconds_between(max_prior_end, "session_start")
    return (
        segments.withColumn("opens", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", F.count_if("opens").over(actor_window))
        .withColumn(
            "changed",
            F.bool_or("is_new").over(Window.partitionBy("actor_id", "session")),
        )
        .filter("changed")
        .select(*segments.columns, "session")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("commit_total").alias("commit_total"),
    ]
