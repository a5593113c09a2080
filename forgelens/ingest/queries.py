"""Flattening and import queries over a data directory. Writes go to a temporary warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.times import parse_event_time
from forgelens.ingest import days, merges
from forgelens.ingest.backfill import Field, backfill_columns
from forgelens.ingest.quarantine import Quarantine, flatten_or_quarantine
from forgelens.operators.normalize import RejectReason, flatten
from forgelens.sources.tables import archive_lines, fetched_events, refetched_lines
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable
from forgelens.warehouse.queries import create_temp_warehouse

log = logging.getLogger(__name__)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid fetched events. Quarantine invalid ones and log the quarantine path."""
    quarantine_dir = Warehouse.temporary(spark).path_of("rejected_events")
    return flatten_or_quarantine(fetched_events(spark, data_dir), quarantine_dir)


def events_missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched events missing an id or timestamp. Any such event rejects its batch."""
    flattened = flatten(fetched_events(spark, data_dir))
    return flattened.filter(F.col("reason") == RejectReason.MISSING_FIELD).select(
        "archive_date", "id", "created_at", "type", "actor_id", "repo_id"
    )


def ids_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched event's actor, repository and push ids, defaulting to 0."""
    return flatten(fetched_events(spark, data_dir)).select(
        "id", "actor_id", "repo_id", "push_id"
    )


def types_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched event's type and ref type, defaulting to ``''``."""
    return flatten(fetched_events(spark, data_dir)).select("id", "type", "ref_type")


def commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each fetched event's commit list, or 0 if it has none."""
    return flatten(fetched_events(spark, data_dir)).select("id", "commit_amount")


def parsed_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched event's raw timestamp and its parsed UTC value (null if invalid)."""
    return fetched_events(spark, data_dir).select(
        "id",
        F.col("created_at").alias("written_time"),
        parse_event_time("created_at").alias("created_at"),
    )


def nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched event's raw nested fields, with nulls where the parent is missing."""
    return fetched_events(spark, data_dir).select(
        "id",
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        "payload.ref_type",
        "payload.push_id",
    )


def validate_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archive lines that would fail an import and return their location and reason."""
    quarantine = Quarantine(Warehouse.temporary(spark))
    quarantine.take_bad_lines(archive_lines(spark, data_dir))
    return quarantine.read().select("file_name", "line_no", "reason")


def typed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each fetched batch that has no invalid events and return the event table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    days.append_batches(warehouse, fetched_events(spark, data_dir))
    return EventTable(warehouse).listing()


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archive events with new ids and return the event table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    merges.merge_new_events(warehouse, archive_lines(spark, data_dir))
    return EventTable(warehouse).listing()


def upsert_refetched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refetched corrections by id and return the event table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    merges.upsert_events(warehouse, refetched_lines(spark, data_dir))
    return EventTable(warehouse).listing()


def backfill_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill action, org id and push size for refetched events and return the event table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    fields = [
        Field("action", "payload.action", "string"),
        Field("org_id", "org.id", "bigint"),
        Field("push_size", "payload.size", "bigint"),
    ]
    report = backfill_columns(warehouse, refetched_lines(spark, data_dir), fields)
    if report.bad_lines:
        log.warning("%s in %s", report, Quarantine(warehouse).location)
    return EventTable(warehouse).listing()
