"""Publish metrics as views over the event table and query them for dashboards."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.plans.metrics import METRICS, ZERO_COMMIT_DEVS, Metric, devs_per_day
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EVENTS


class DayNotLoaded(LookupError):
    """Raised when no events have been imported for the load date that the metrics require."""


def publish_view(warehouse: Warehouse, metric: Metric) -> None:
    """Create or replace one metric's view."""
    source_cte = (
        f"WITH {EVENTS.name} AS (SELECT * FROM {warehouse.full_name(EVENTS.name)})"
    )
    warehouse.create_or_replace_view(metric.name, f"{source_cte}\n{metric.sql}")


def publish_views_if_imported(warehouse: Warehouse, load_date: date) -> None:
    """Publish all metric views, or raise ``DayNotLoaded`` if ``load_date`` has no events."""
    if warehouse.read(EVENTS.name).filter(F.col("load_date") == load_date).isEmpty():
        raise DayNotLoaded(
            f"No events are loaded for {load_date}; nothing was published."
        )
    publish_views(warehouse)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace every metric's view."""
    for metric in METRICS:
        publish_view(warehouse, metric)


def register_missing_views(warehouse: Warehouse) -> None:
    """Register any missing metric views. An in-memory catalog needs this in every session."""
    for metric in METRICS:
        if not warehouse.spark.catalog.tableExists(warehouse.full_name(metric.name)):
            publish_view(warehouse, metric)


def read_published_metrics(warehouse: Warehouse) -> DataFrame:
    """Union all metric views as ``view_name``, ``period``, ``entity_id`` and ``metric_value``.

    Each view's rows are already unique, so ``distinct()`` adds no shuffle. It is there to let Spark
    eliminate the view's sort.
    """
    views = [
        warehouse.read(metric.name)
        .distinct()
        .select(*metric.common_key(), F.col(metric.value).alias("metric_value"))
        for metric in METRICS
    ]
    return reduce(DataFrame.unionByName, views)


def get_dashboard_series(warehouse: Warehouse) -> DataFrame:
    """Return the daily count of active developers with no commits, from the published view."""
    return devs_per_day(warehouse.read(ZERO_COMMIT_DEVS.name))
