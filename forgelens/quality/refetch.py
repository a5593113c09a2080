"""Compare refetched archive days with the original download and with the event table."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import pushed_commits
from forgelens.functions.times import event_day
from forgelens.operators.decode import check_lines
from forgelens.operators.normalize import valid_events
from forgelens.plans import metrics
from forgelens.schema import FLAT_COLUMNS
from forgelens.scratch import materialize
from forgelens.sources.archive import archive_day, archive_hour

_VALUE_COLUMNS = sorted(name for name in FLAT_COLUMNS if name != "id")
_SIDES = ("old", "new")


def archive_store_reconciliation(
    events: DataFrame, fresh_lines: DataFrame
) -> DataFrame:
    """Count the event table's matched, missing and surplus rows for each refetched day.

    Rows are compared as multisets over all flat columns, so a changed event counts as one missing
    and one surplus row. A day that is not ``in_sync`` needs a reload.
    """
    source = check_lines(fresh_lines).select(
        archive_day().alias("load_date"),
        *FLAT_COLUMNS,
        F.when(F.isnull("reason"), "source").otherwise("bad").alias("side"),
    )
    is_refetched = F.col("load_date").isin(_collect_archive_days(fresh_lines))
    stored = events.filter(is_refetched).withColumn("side", F.lit("stored"))
    counts = [
        F.count_if(F.col("side") == side).alias(side)
        for side in ("bad", "source", "stored")
    ]
    row_counts = (
        source.unionByName(stored.select(*source.columns))
        .groupBy("load_date", *FLAT_COLUMNS)
        .agg(*counts)
    )
    return (
        row_counts.groupBy("load_date")
        .agg(
            F.sum("bad").alias("bad_lines"),
            F.sum("source").alias("source_rows"),
            F.sum("stored").alias("stored_rows"),
            F.sum(F.least("source", "stored")).alias("matched_rows"),
        )
        .withColumn("missing_rows", F.col("source_rows") - F.col("matched_rows"))
        .withColumn("surplus_rows", F.col("stored_rows") - F.col("matched_rows"))
        .withColumn(
            "in_sync", F.greatest("bad_lines", "missing_rows", "surplus_rows") == 0
        )
    )


def refetch_changes(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the events added, removed or changed between two downloads of the same archive days.

    Each download is deduplicated to the last valid line per event and day. Only the flat columns
    are compared, so key order, unused keys and timestamp formatting do not affect the result.
    """

    def get_latest_version(side: str) -> Column:
        position = F.when(F.col("side") == side, F.struct(archive_hour(), "line_no"))
        return F.max_by(F.struct(*_VALUE_COLUMNS), position).alias(side)

    combined_lines = (
        old_lines.withColumn("side", F.lit("old"))
        .unionByName(new_lines.withColumn("side", F.lit("new")))
        .filter(
            archive_day().isin(
                _collect_archive_days(old_lines) & _collect_archive_days(new_lines)
            )
        )
    )
    latest_versions = (
        valid_events(check_lines(combined_lines))
        .groupBy(archive_day().alias("archive_date"), "id")
        .agg(*map(get_latest_version, _SIDES))
    )
    old, new = map(F.col, _SIDES)
    changed_columns = [F.when(old[name] != new[name], name) for name in _VALUE_COLUMNS]
    commit_delta = F.zeroifnull(new["commit_amount"]) - F.zeroifnull(
        old["commit_amount"]
    )
    return latest_versions.filter(~old.eqNullSafe(new)).select(
        "archive_date",
        "id",
        _change_kind(old, new),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        commit_delta.alias("commit_delta"),
    )


def metric_changes_after_reload(events: DataFrame, fresh_lines: DataFrame) -> DataFrame:
    """Return the metric rows that reloading the refetched days would add, remove or change.

    Each event is flagged as belonging to the old table, the new table or both, so a single
    aggregation computes a metric's before and after values without joining two results.
    """
    flagged = _combine_old_and_new_events(events, fresh_lines).withColumn(
        "events_date", event_day()
    )
    is_affected = F.col("old") != F.col("new")
    affected_days = flagged.filter(is_affected).select("events_date").distinct()
    actor_days = (
        flagged.join(F.broadcast(affected_days), "events_date", "left_semi")
        .groupBy("events_date", "actor_id")
        .agg(
            _old_and_new_sums(pushed_commits()).alias("pushed"),
            _old_and_new_sums(F.col("commit_amount")).alias("any"),
        )
    )
    counts = _old_and_new_sums(F.lit(1))
    creators = (
        metrics.repo_creations(flagged).groupBy("actor_id").agg(counts.alias("repos"))
    )
    repositories = (
        metrics.pushes(flagged)
        .groupBy("repo_id", "actor_id")
        .agg(*(F.bool_or(side).alias(side) for side in _SIDES))
        .groupBy("repo_id")
        .agg(counts.alias("members"))
    )
    comparisons = [
        _explode_comparisons(
            actor_days,
            _metric_comparison(metrics.MULTI_COMMIT_DEVS, "pushed"),
            _metric_comparison(metrics.ZERO_COMMIT_DEVS, "any"),
        ),
        _explode_comparisons(
            creators, _metric_comparison(metrics.MULTI_REPO_DEVS, "repos")
        ),
        _explode_comparisons(
            repositories, _metric_comparison(metrics.LARGE_REPOS, "members")
        ),
    ]
    old, new = F.col("old_value"), F.col("new_value")
    return (
        reduce(DataFrame.unionByName, comparisons)
        .filter(~old.eqNullSafe(new))
        .select("*", _change_kind(old, new))
    )


def _combine_old_and_new_events(events: DataFrame, fresh_lines: DataFrame) -> DataFrame:
    """Union stored and refetched events, with ``old`` and ``new`` table membership flags."""
    refetched = materialize(
        check_lines(fresh_lines).select(
            *FLAT_COLUMNS, archive_day().alias("load_date"), "reason"
        )
    )
    bad_counts = (
        refetched.groupBy("load_date").agg(F.count("reason").alias("bad")).collect()
    )
    is_reloaded = F.col("load_date").isin(
        [row.load_date for row in bad_counts if not row.bad]
    )
    stored = events.select(
        *FLAT_COLUMNS, F.lit(True).alias("old"), (~is_reloaded).alias("new")
    )
    added = refetched.filter(is_reloaded).withColumns(
        {"old": F.lit(False), "new": F.lit(True)}
    )
    return stored.unionByName(added.select(*stored.columns))


def _old_and_new_sums(amount: Column) -> Column:
    """Sum ``amount`` separately over the old and new tables. A side with no rows is null."""
    return F.struct(
        *(F.sum(F.when(F.col(side), amount)).alias(side) for side in _SIDES)
    )


def _metric_comparison(metric: metrics.Metric, sums_column: str) -> Column:
    """Build a group's old and new metric values, each null if the metric excludes the group."""
    old, new = (F.col(sums_column)[side] for side in _SIDES)
    return F.struct(
        *metric.common_key(),
        F.when(metric.lists(old), old).alias("old_value"),
        F.when(metric.lists(new), new).alias("new_value"),
    )


def _explode_comparisons(df: DataFrame, *comparisons: Column) -> DataFrame:
    return df.select(F.inline(F.array(*comparisons)))


def _change_kind(old: Column, new: Column) -> Column:
    kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return kind.alias("change_kind")


def _collect_archive_days(lines: DataFrame) -> set[date]:
    """Collect the archive days. Filtering on literals, unlike a join, lets Spark prune files."""
    return {day for (day,) in lines.select(archive_day()).distinct().collect()}
