"""Summary tables for querying developer activity without rescanning the events."""

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import event_day, event_month
from forgelens.plans.estimates import daily_actor_sketches
from forgelens.plans.metrics import actor_days
from forgelens.schema import BINARY, DATE, INT, LONG, build_schema
from forgelens.scratch import Scratch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable
from forgelens.warehouse.partitions import Partitions
from forgelens.warehouse.table import TableLayout, Table

_SUMS = ("event_count", "daily_commits", "pushed_commits", "repos_created")
_MERGED_LOADS = "load_fingerprints"
_FILES = "load_files"

ACTOR_DAYS = TableLayout(
    name="actor_days",
    columns=build_schema(actor_id=LONG, **dict.fromkeys(_SUMS, LONG), events_date=DATE),
    partition_by=("events_date",),
    sort_by=("actor_id",),
)

DAILY_SKETCHES = TableLayout(
    name="daily_actor_sketches",
    columns=build_schema(
        events_date=DATE,
        event_count=LONG,
        active=BINARY,
        committing=BINARY,
        event_month=INT,
    ),
    partition_by=("event_month",),
    sort_by=("events_date",),
    derived={"event_month": lambda: event_month("events_date")},
)


class _LoadStats(NamedTuple):
    """A fingerprint of a load's summary inputs, and its events' distinct arrival delays in days."""

    fingerprint: str
    days_late: list[int]


def update_summary(warehouse: Warehouse, load_dates: Iterable[date] = ()) -> list[date]:
    """Merge the given loads into the summary, and refresh previously merged loads that changed.

    Reloads, upserts and deduplication all write new files, so a previously merged load only needs
    rescanning if its file paths changed.
    """
    table = EventTable(warehouse).for_writing()
    summary = Table(warehouse, ACTOR_DAYS).for_writing()
    path_hashes = dict(
        table.files().groupBy("load_date").agg(F.bit_xor(F.xxhash64("path"))).collect()
    )
    checkpoint = summary.progress()
    merged_stats = checkpoint.get(_MERGED_LOADS, {})
    previous_hashes = checkpoint.get(_FILES, {})
    changed_loads = [
        load
        for load in merged_stats
        if path_hashes.get(load, 0) != previous_hashes.get(load)
    ]
    merged_dates = merge_loads(
        warehouse, table.read(), [*load_dates, *map(date.fromisoformat, changed_loads)]
    )
    summary.for_writing().note({_FILES: path_hashes})
    return merged_dates


def merge_loads(
    warehouse: Warehouse, events: DataFrame, load_dates: Iterable[date]
) -> list[date]:
    """Merge the given loads into the actor-day summary and return the load dates processed.

    New loads are added incrementally to the days they cover. If a previously merged load has
    changed, its days are recomputed. Fingerprints are committed atomically with the data, so
    unchanged loads are skipped even after an interruption. Loads with no events yet are skipped.
    """
    summary = Table(warehouse, ACTOR_DAYS).for_writing()
    checkpoint = summary.progress().get(_MERGED_LOADS, {})
    merged_stats = {
        date.fromisoformat(load): _LoadStats(*values)
        for load, values in checkpoint.items()
    }
    load_dates = set(load_dates)
    incoming_stats = _collect_load_stats(
        events.filter(F.col("load_date").isin(load_dates))
    )
    pending_loads = {
        load
        for load in load_dates
        if incoming_stats.get(load) != merged_stats.get(load)
    }
    if not pending_loads:
        return []

    new_loads = pending_loads - merged_stats.keys()
    changed_loads = pending_loads & merged_stats.keys()
    stale_days = _get_affected_days(changed_loads, merged_stats) | _get_affected_days(
        changed_loads, incoming_stats
    )
    incremental_days = _get_affected_days(new_loads, incoming_stats) - stale_days
    merged_stats = {
        load: merged_stats[load] for load in merged_stats.keys() - pending_loads
    } | incoming_stats
    overlapping_loads = [
        load
        for load in merged_stats
        if _get_affected_days({load}, merged_stats) & stale_days
    ]
    is_stale = F.col("load_date").isin(overlapping_loads) & event_day().isin(stale_days)
    events_to_aggregate = events.filter(F.col("load_date").isin(new_loads) | is_stale)
    totals = (
        summary.read(Partitions.having("events_date", incremental_days))
        .unionByName(summary.conform(actor_days(events_to_aggregate)))
        .groupBy("events_date", "actor_id")
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )
    progress = {
        _MERGED_LOADS: {str(load): stats for load, stats in merged_stats.items()}
    }
    summary.replace(
        totals,
        Partitions.having("events_date", incremental_days | stale_days),
        progress,
    )
    return sorted(pending_loads)


def actor_day_summary(warehouse: Warehouse) -> DataFrame:
    """Return the stored event, commit, pushed commit and new repository counts per actor-day."""
    return Table(warehouse, ACTOR_DAYS).read().select("events_date", "actor_id", *_SUMS)


def store_daily_sketches(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert one sketch row (at most 33 KB) per event date and return all stored rows.

    Existing dates are overwritten, so ``events`` must include every event for the dates to refresh.
    """
    sketches = Table(warehouse, DAILY_SKETCHES).for_writing()
    with Scratch(warehouse.spark) as scratch:
        sketches.upsert(scratch.save(daily_actor_sketches(events)), ["events_date"])
    return sketches.rows()


def _collect_load_stats(events: DataFrame) -> dict[date, _LoadStats]:
    row_hash = F.xxhash64(event_day(), "actor_id", "type", "ref_type", "commit_amount")
    stats_df = events.groupBy("load_date").agg(
        F.sum(row_hash.cast("decimal(20)")).cast("string"),
        F.sort_array(F.collect_set(F.datediff("load_date", event_day()))),
    )
    return {load: _LoadStats(*values) for load, *values in stats_df.collect()}


def _get_affected_days(
    load_dates: set[date], load_stats: dict[date, _LoadStats]
) -> set[date]:
    known_loads = load_dates & load_stats.keys()
    return {
        load - timedelta(days=delay)
        for load in known_loads
        for delay in load_stats[load].days_late
    }
