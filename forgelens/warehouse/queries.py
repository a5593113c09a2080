"""Warehouse operations that run against a data directory, each in its own temporary warehouse."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.plans.estimates import active_devs_by_period
from forgelens.plans.metrics import (
    LARGE_REPOS,
    MULTI_COMMIT_DEVS,
    ZERO_COMMIT_DEVS,
    devs_per_day,
)
from forgelens.session import default_settings
from forgelens.sources.tables import TABLES, stored_events, table_path
from forgelens.warehouse import summaries, views
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.compaction import compact
from forgelens.warehouse.events import EVENTS, EventTable

# Ad hoc analyst query. It pre-aggregates by repository and actor before joining. The REBALANCE
# hint gives the join its own shuffle, so Spark can split partitions skewed by very active accounts.
CREATORS_IN_LARGE_PROJECTS = """
WITH contributions AS (
    SELECT repo_id, actor_id, count(*) AS events, sum(commit_amount) AS commits
    FROM archive_events
    WHERE type = :event_type
    GROUP BY repo_id, actor_id
), by_creators AS (
    SELECT repo_id, sum(events) AS events, count(*) AS creators, sum(commits) AS commits
    FROM contributions
    LEFT SEMI JOIN (SELECT /*+ REBALANCE */ actor_id FROM devs_own_more_than_one_repo)
        USING (actor_id)
    GROUP BY repo_id
)
SELECT repo_id,
       count_distinct_actors,
       coalesce(events, 0) AS creator_events,
       coalesce(creators, 0) AS creator_count,
       coalesce(commits, 0) AS creator_commits
FROM repo_more_than_ten_members LEFT JOIN by_creators USING (repo_id)
"""

# An analyst-defined view with a placeholder for its filter, followed by a query against that view.
REPO_LAST_ACTIVITY = """
SELECT repo_id, count(*) AS event_count, to_date(max(created_at)) AS last_day
FROM archive_events WHERE {} GROUP BY repo_id
"""
IDLE_REPOS = """
SELECT *, datediff(:as_of, last_day) AS idle_days
FROM repo_last_activity WHERE last_day <= :as_of - :min_idle
"""


@contextmanager
def warehouse_over(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = (EVENTS.name,)
) -> Iterator[Warehouse]:
    """Yield a warehouse of external tables over ``data_dir``, and drop its database on exit.

    DataFrames created in the block locate their files without the catalog, so they stay readable.
    """
    warehouse = Warehouse.temporary(spark)
    try:
        with default_settings(
            spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            for name in tables:
                warehouse.attach(name, table_path(data_dir, name), TABLES[name])
            yield warehouse
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with a writable copy of the event table in ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    EventTable(warehouse).append(stored_events(spark, data_dir))
    return warehouse


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every table in ``data_dir`` in a new database and return their row counts."""
    with warehouse_over(spark, data_dir, TABLES) as warehouse:
        counts = [
            warehouse.read(name).select(F.lit(name), F.count("*")) for name in TABLES
        ]
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def create_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database and event table over existing files, and count rows per partition."""
    source = create_temp_warehouse(spark, data_dir)
    table = EventTable(Warehouse(spark, source.location, f"{source.database}_declared"))
    return (
        table.read().groupBy(*EVENTS.partition_by).agg(F.count("*").alias("row_count"))
    )


def partitioned_sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by month and sorted by id, and return per-month statistics."""
    return EventTable(create_temp_warehouse(spark, data_dir)).describe_months()


def events_table_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2023, 12, 18),
    last_day: date | None = date(2024, 1, 14),
) -> DataFrame:
    """Return the events in a date range, by default the four weeks around New Year 2024."""
    return EventTable(create_temp_warehouse(spark, data_dir)).scan(first_day, last_day)


def deduplicate_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event table by id and return the result."""
    table = EventTable(create_temp_warehouse(spark, data_dir)).for_writing()
    table.deduplicate()
    return table.listing()


def compact_event_table(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Load the event table in several appends, compact its small files and return the result."""
    table = EventTable(Warehouse.temporary(spark))
    events = stored_events(spark, data_dir)
    for batch_index in range(appends):
        table.append(
            events.filter(F.pmod(F.xxhash64("id"), F.lit(appends)) == batch_index)
        )
    compact(table)
    return table.listing()


def create_or_replace_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the large repositories metric as a view and return its rows."""
    with warehouse_over(spark, data_dir) as warehouse:
        views.publish_view(warehouse, LARGE_REPOS)
        return warehouse.read(LARGE_REPOS.name)


def publish_metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metric views for the latest load and return the union of their rows."""
    with warehouse_over(spark, data_dir) as warehouse:
        (latest_load_date,) = (
            warehouse.read(EVENTS.name).agg(F.max("load_date")).first()
        )
        views.publish_views_if_imported(warehouse, latest_load_date)
        return views.read_published_metrics(warehouse)


def zero_commit_devs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of active developers with no commits, from the published view."""
    with warehouse_over(spark, data_dir) as warehouse:
        views.publish_view(warehouse, ZERO_COMMIT_DEVS)
        return views.get_dashboard_series(warehouse)


def multi_commit_devs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of developers with multiple commits, from the published view."""
    with warehouse_over(spark, data_dir) as warehouse:
        views.publish_view(warehouse, MULTI_COMMIT_DEVS)
        return devs_per_day(warehouse.read(MULTI_COMMIT_DEVS.name))


def creators_in_large_projects(
    spark: SparkSession, data_dir: str, event_type: str = "PushEvent"
) -> DataFrame:
    """Query the event table and two views for multi-repo creators' activity in large projects."""
    with warehouse_over(spark, data_dir) as warehouse:
        views.register_missing_views(warehouse)
        return warehouse.sql(CREATORS_IN_LARGE_PROJECTS, {"event_type": event_type})


def actor_day_rollup_refresh(
    spark: SparkSession, data_dir: str, daily_loads: int = 3
) -> DataFrame:
    """Backfill the actor-day summary from older loads, then merge the latest ones incrementally.

    The last load is submitted twice to simulate a job retry.
    """
    warehouse = Warehouse.temporary(spark)
    events = stored_events(spark, data_dir)
    load_dates = sorted(
        day for (day,) in events.select("load_date").distinct().collect()
    )
    backfill_count = max(len(load_dates) - daily_loads, 0)
    summaries.merge_loads(warehouse, events, load_dates[:backfill_count])
    for load_date in load_dates[backfill_count:] + load_dates[-1:]:
        summaries.merge_loads(warehouse, events, [load_date])
    return summaries.actor_day_summary(warehouse)


def approx_active_devs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate active developers per period from the sketches alone."""
    events = stored_events(spark, data_dir)
    return active_devs_by_period(
        summaries.store_daily_sketches(Warehouse.temporary(spark), events)
    )
