"""Summary reports comparing the metrics, their thresholds and overall activity."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.times import event_day, event_month
from forgelens.plans.metrics import (
    COMMITS_THRESHOLD,
    MEMBERS_THRESHOLD,
    REPOS_THRESHOLD,
    actor_days,
    commits_per_actor_day,
    creations_per_actor,
    members_per_repo,
    pushes,
)

_WHOLE_PERIOD = 0


def monthly_metric_summary(events: DataFrame) -> DataFrame:
    """Compute the row counts of the four metrics, evaluating each month's events independently."""
    developer_metrics = (
        actor_days(events)
        .groupBy(event_month("events_date").alias("event_month"), "actor_id")
        .agg(
            F.sum("repos_created").alias("repos_created"),
            F.count_if(F.col("pushed_commits") > COMMITS_THRESHOLD).alias(
                "multi_commit_days"
            ),
            F.count_if(F.col("daily_commits") == 0).alias("zero_commit_days"),
        )
        .groupBy("event_month")
        .agg(
            F.count("*").alias("active_devs"),
            F.count_if(F.col("repos_created") > REPOS_THRESHOLD).alias(
                "multi_repo_devs"
            ),
            F.sum("multi_commit_days").alias("multi_commit_dev_days"),
            F.sum("zero_commit_days").alias("zero_commit_dev_days"),
        )
    )
    repo_metrics = (
        pushes(events)
        .groupBy(event_month().alias("event_month"), "repo_id")
        .agg(F.count_distinct("actor_id").alias("members"))
        .groupBy("event_month")
        .agg(F.count_if(F.col("members") > MEMBERS_THRESHOLD).alias("large_repos"))
    )
    return developer_metrics.join(repo_metrics, "event_month", "left").fillna(
        0, ["large_repos"]
    )


def metric_threshold_sweep(events: DataFrame) -> DataFrame:
    """Count the groups at and above each observed value of each metric's measure."""
    measures = {
        "repos_created": creations_per_actor(events).select("repo_created_count"),
        "daily_commits": commits_per_actor_day(pushes(events)).select("daily_commits"),
        "repo_members": members_per_repo(events).select("count_distinct_actors"),
    }
    measure_dfs = [
        df.toDF("threshold").withColumn("measure", F.lit(name))
        for name, df in measures.items()
    ]
    histogram = (
        reduce(DataFrame.unionByName, measure_dfs)
        .groupBy("measure", "threshold")
        .agg(F.count("*").alias("groups_at"))
    )
    # Counts that sum to n have at most sqrt(2n) distinct values, so window partitions stay small.
    measure_window = Window.partitionBy("measure")
    total = F.sum("groups_at").over(measure_window)
    num_above = total - F.sum("groups_at").over(measure_window.orderBy("threshold"))
    return histogram.withColumns(
        {"groups_above": num_above, "share_above": num_above / total}
    )


def activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up event, commit and exact distinct actor and repo counts by day, month and all time.

    Each period has one row per event type, plus a total row flagged with ``all_types``.
    """
    dated_events = events.withColumns(
        {"month": F.trunc(event_day(), "month"), "day": F.dayofmonth("created_at")}
    )
    metric_cols = ["event_count", "commit_total", "actor_count", "repo_count"]
    rollup = (
        _rollup_additive_metrics(dated_events)
        .unionByName(_rollup_distinct_counts(dated_events), allowMissingColumns=True)
        .groupBy("month", "day", "type")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    period = (
        F.when(F.isnull("month"), "all")
        .when(
            F.col("day") == _WHOLE_PERIOD,
            F.substring(F.col("month").cast("string"), 1, 7),
        )
        .otherwise(F.date_add("month", F.col("day") - 1).cast("string"))
    )
    return rollup.select(
        period.alias("period"),
        F.isnull("type").alias("all_types"),
        F.coalesce("type", F.lit("")).alias("type"),
        *metric_cols,
    )


def _rollup_additive_metrics(dated_events: DataFrame) -> DataFrame:
    """Sum events and commits for each grouping set, after pre-aggregating by day and type."""
    periods = [["month", "day"], ["month"], []]
    return (
        dated_events.groupBy("month", "day", "type")
        .agg(F.count("*").alias("events"), F.sum("commit_amount").alias("commits"))
        .groupingSets(
            periods + [[*period, "type"] for period in periods], "month", "day", "type"
        )
        .agg(
            F.sum("events").alias("event_count"), F.sum("commits").alias("commit_total")
        )
        .fillna(_WHOLE_PERIOD, ["day"])
    )


def _rollup_distinct_counts(dated_events: DataFrame) -> DataFrame:
    """Count distinct actors and repositories without shuffling a copy of the ids per rollup level.

    Events are aggregated to one row per id, month and type with a bitmask of active days; bit 0
    represents the whole month. Coarser levels count each id only on its first row in the group.
    """
    entity_ids = F.posexplode(F.array("actor_id", "repo_id")).alias("kind", "entity")
    day_mask = F.col("days")
    activity_masks = (
        dated_events.select("month", "day", "type", entity_ids)
        .groupBy("entity", "kind", "month", "type")
        .agg(F.bit_or(F.expr("shiftleft(1L, day) | 1")).alias("days"))
    )
    entity_window = Window.partitionBy("entity", "kind").orderBy("month", "type")
    month_window = Window.partitionBy("entity", "kind", "month").orderBy("type")
    type_window = Window.partitionBy("entity", "kind", "type").orderBy("month")
    seen_mask = F.bit_or(day_mask).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_occurrences = (
        activity_masks.withColumn("first_ever", F.row_number().over(entity_window) == 1)
        .withColumn(
            "new_days", day_mask.bitwiseAND(F.bitwise_not(F.zeroifnull(seen_mask)))
        )
        .withColumn("first_of_type", F.row_number().over(type_window) == 1)
    )
    rollup_levels_expr = """stack(4,
        month, type, days,
        month, NULL, new_days,
        NULL,  type, BIGINT(first_of_type),
        NULL,  NULL, BIGINT(first_ever)) AS (month, type, days)"""
    # Index of the highest set bit. Adding 0.5 avoids log2 rounding errors at exact powers of two.
    last_day = F.floor(F.log2(day_mask + 0.5)).cast("int")
    return (
        first_occurrences.selectExpr("kind", rollup_levels_expr)
        .filter(day_mask != 0)
        .withColumn("day", F.explode(F.sequence(F.lit(_WHOLE_PERIOD), last_day)))
        .filter(F.getbit(day_mask, "day") == 1)
        .groupBy("month", "day", "type")
        .agg(
            F.count_if(F.col("kind") == 0).alias("actor_count"),
            F.count_if(F.col("kind") == 1).alias("repo_count"),
        )
    )
