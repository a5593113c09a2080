"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.quality import archive, duplicates, loads, refetch
from forgelens.sources.tables import archive_lines, refetched_lines, stored_events


def batch_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import and return counts per archive day."""
    return archive.batch_event_count(archive_lines(spark, data_dir))


def missing_archive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours with no archive file."""
    return archive.missing_archive_hours(archive_lines(spark, data_dir))


def raw_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's keys by event type and JSON type."""
    return archive.raw_key_census(archive_lines(spark, data_dir))


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's loaded row count and whether it is ready for metric computation."""
    return loads.load_coverage(stored_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load's events by how many days late they arrived."""
    return loads.late_event_report(stored_events(spark, data_dir))


def dashboard_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events changed each day's dashboard count."""
    return loads.dashboard_restatement(stored_events(spark, data_dir))


def unknown_value_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often missing values were filled with defaults."""
    return loads.unknown_value_rates(stored_events(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with unusually low or high event volume."""
    return loads.hourly_volume_anomalies(stored_events(spark, data_dir))


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load date for duplicate loads and for duplicate or conflicting events."""
    return duplicates.duplicate_load_audit(stored_events(spark, data_dir))


def duplicate_impact_on_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric rows that are inflated by duplicate events."""
    return duplicates.duplicate_impact_on_metrics(stored_events(spark, data_dir))


def repo_creation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories with multiple creation events, or with events before their creation."""
    return duplicates.repo_creation_conflicts(stored_events(spark, data_dir))


def archive_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table against the refetched archive days."""
    events = stored_events(spark, data_dir)
    fresh_lines = refetched_lines(spark, data_dir)
    return refetch.archive_store_reconciliation(events, fresh_lines)


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that differ between two downloads of the same days."""
    return refetch.refetch_changes(
        archive_lines(spark, data_dir), refetched_lines(spark, data_dir)
    )


def metric_changes_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the metrics would change if the refetched days were reloaded."""
    events = stored_events(spark, data_dir)
    fresh_lines = refetched_lines(spark, data_dir)
    return refetch.metric_changes_after_reload(events, fresh_lines)
