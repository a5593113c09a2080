"""Completeness, timeliness and anomaly checks for the stored loads."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.events import has_actor, has_repo
from forgelens.functions.times import HOUR_SECONDS, event_day, slot_start, time_slot
from forgelens.operators.calendars import fill_gaps
from forgelens.schema import UNKNOWN_ID

_WEEK_HOURS = 7 * 24


def load_coverage(
    events: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Count the rows loaded for each day in a range, by default from the first load to the last.

    ``ready`` means that the day has rows, not that it has all 24 hours.
    """
    load_date = F.col("load_date")
    if first_day:
        events = events.filter(load_date >= first_day)
    if last_day:
        events = events.filter(load_date <= last_day)
    bounds = F.lit([day for day in (first_day, last_day) if day]).cast("array<date>")
    df = events.select(load_date, F.lit(1).alias("rows"))
    df = df.union(
        events.sparkSession.range(0, 1, 1, 1).select(F.explode(bounds), F.lit(0))
    )
    load_counts = df.groupBy(load_date).agg(F.sum("rows").alias("row_count"))
    return fill_gaps(load_counts, "load_date").withColumn(
        "ready", F.col("row_count") > 0
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Summarize each load by ``days_late``, which is negative for events dated after the load."""
    days_late = F.datediff("load_date", event_day())
    load_total = F.sum("event_count").over(Window.partitionBy("load_date"))
    return (
        events.groupBy("load_date", days_late.alias("days_late"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("actor_id").alias("actor_count"),
            F.sum("commit_amount").alias("commit_total"),
        )
        .withColumn("load_share", F.col("event_count") / load_total)
    )


def dashboard_restatement(events: DataFrame) -> DataFrame:
    """Compare each day's count of zero-commit developers before and after late-arriving events."""
    on_time_commits = F.when(F.col("load_date") <= event_day(), F.col("commit_amount"))
    was_idle = F.col("idle_at_first")
    is_idle = F.col("idle_in_the_end")
    return (
        events.groupBy(event_day().alias("events_date"), "actor_id")
        .agg(
            F.sum(on_time_commits).eqNullSafe(0).alias("idle_at_first"),
            (F.sum("commit_amount") == 0).alias("idle_in_the_end"),
        )
        .groupBy("events_date")
        .agg(
            F.count_if(was_idle).alias("first_count"),
            F.count_if(is_idle).alias("final_count"),
            F.count_if(is_idle & ~was_idle).alias("actors_added"),
            F.count_if(was_idle & ~is_idle).alias("actors_removed"),
        )
    )


def unknown_value_rates(events: DataFrame) -> DataFrame:
    """Report how often missing values were filled with defaults, per load and event type."""
    return events.groupBy("load_date", "type").agg(
        F.count("*").alias("event_count"),
        F.count_if(~has_actor()).alias("no_actor"),
        F.count_if(~has_repo()).alias("no_repo"),
        F.count_if(F.col("push_id") == UNKNOWN_ID).alias("no_push_id"),
        F.count_if(F.col("ref_type") == "").alias("no_ref_type"),
        F.count_if(F.col("commit_amount") == 0).alias("no_commits"),
        (F.count_if(~has_actor() | ~has_repo()) / F.count("*")).alias(
            "unattributed_share"
        ),
    )


def hourly_volume_anomalies(
    events: DataFrame, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Return the hours whose event count is far from the median for that hour of the week.

    Empty hours are included, since an outage produces no rows. A duplicate load shows up as a high
    count.
    """
    hour = time_slot("created_at", HOUR_SECONDS)
    hourly_counts = events.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("event_count")
    )
    hour_of_week_window = Window.partitionBy(F.pmod("hour", F.lit(_WEEK_HOURS)))
    count = F.col("event_count")
    baseline = F.col("usual_count")
    direction = F.when(count < low * baseline, "low").when(
        count > high * baseline, "high"
    )
    return (
        fill_gaps(hourly_counts, "hour")
        .withColumn("usual_count", F.median(count).over(hour_of_week_window))
        .withColumn("direction", direction)
        .filter((baseline > 0) & F.isnotnull("direction"))
        .select(
            slot_start("hour", HOUR_SECONDS).alias("hour_start"),
            count,
            baseline,
            "direction",
        )
    )
