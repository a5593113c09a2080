"""Detect duplicates in the event table and measure their impact on the metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.events import (
    has_repo,
    is_commit_push,
    is_push,
    is_repo_creation,
)
from forgelens.functions.times import event_day
from forgelens.operators.joins import join_events
from forgelens.plans.metrics import (
    COMMITS_THRESHOLD,
    MULTI_COMMIT_DEVS,
    MULTI_REPO_DEVS,
    REPOS_THRESHOLD,
    repo_creations,
)
from forgelens.schema import FLAT_COLUMNS
from forgelens.scratch import materialize


def duplicate_load_audit(events: DataFrame) -> DataFrame:
    """Summarize duplicate, conflicting and previously loaded event ids for each load.

    A ``min_copies`` of 2 or more indicates that the entire day was loaded more than once.
    """
    keys = ["id", "load_date"]
    id_counts = events.groupBy(*keys).agg(F.count("*").alias("copies"))
    dup_keys = materialize(id_counts.filter(F.col("copies") > 1).select(*keys))
    dup_rows = join_events(events, dup_keys, keys, "left_semi").select(
        *FLAT_COLUMNS, "load_date"
    )
    conflicts = (
        dup_rows.distinct().groupBy(*keys).agg((F.count("*") > 1).alias("conflicting"))
    )
    first_load = F.min("load_date").over(Window.partitionBy("id"))
    id_stats = id_counts.join(conflicts, keys, "left").withColumn(
        "first_load", first_load
    )
    return id_stats.groupBy("load_date").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_ids"),
        F.min("copies").alias("min_copies"),
        F.max("copies").alias("max_copies"),
        F.count_if("conflicting").alias("conflicting_ids"),
        F.count_if(F.col("first_load") < F.col("load_date")).alias("ids_seen_earlier"),
    )


def duplicate_impact_on_metrics(events: DataFrame) -> DataFrame:
    """Return the rows of the creation and commit metrics that are inflated by exact duplicates.

    ``still_listed`` is false for a row that exceeds its threshold only because of duplicates.
    The other two metrics are unaffected by duplicates.
    """
    event_counts = (
        events.filter(is_commit_push() | is_repo_creation())
        .groupBy(*FLAT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    amount = F.when(is_push(), F.col("commit_amount")).otherwise(1)
    totals = event_counts.groupBy(
        F.when(is_push(), event_day()).alias("push_day"), "actor_id"
    ).agg(
        F.sum(amount * F.col("copies")).alias("stored_value"),
        F.sum(amount).alias("clean_value"),
    )
    is_daily = F.isnotnull("push_day")
    threshold = F.when(is_daily, COMMITS_THRESHOLD).otherwise(REPOS_THRESHOLD)
    stored_value = F.col("stored_value")
    deduped_value = F.col("clean_value")
    return totals.filter(
        (stored_value > threshold) & (stored_value != deduped_value)
    ).select(
        F.when(is_daily, MULTI_COMMIT_DEVS.name)
        .otherwise(MULTI_REPO_DEVS.name)
        .alias("view_name"),
        F.coalesce(F.col("push_day").cast("string"), F.lit("all")).alias("period"),
        "actor_id",
        stored_value,
        deduped_value,
        (deduped_value > threshold).alias("still_listed"),
    )


def repo_creation_conflicts(events: DataFrame) -> DataFrame:
    """Return repositories with multiple creation events, or with events before the first creation.

    Each creation counts towards its actor's repository total, and deduplication cannot remove them
    because their ids differ. Earlier events suggest clock skew or a reused repository id.
    """
    creations = (
        repo_creations(events.filter(has_repo()))
        .groupBy("repo_id")
        .agg(
            F.min("created_at").alias("first_created_at"),
            F.count_distinct("id").alias("creation_events"),
            F.count_distinct("actor_id").alias("creators"),
        )
    )
    first_seen = events.groupBy("repo_id").agg(F.min("created_at").alias("first_seen"))
    is_conflict = (F.col("creation_events") > 1) | (
        F.col("first_seen") < F.col("first_created_at")
    )
    conflicts = materialize(creations.join(first_seen, "repo_id").filter(is_conflict))
    return (
        join_events(events, conflicts, ["repo_id"])
        .groupBy(*creations.columns)
        .agg(
            F.count_if(F.col("created_at") < F.col("first_created_at")).alias(
                "earlier_events"
            )
        )
    )
