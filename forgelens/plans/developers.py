"""Developer activity reports.

Each report first aggregates events to one row per actor and day, week or repository. This bounds
the size of per-actor window partitions by the date range, even for very active accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.events import is_commit_push
from forgelens.functions.times import event_day, week_start
from forgelens.operators.calendars import fill_gaps
from forgelens.operators.joins import lookup_join, shared_by_joins
from forgelens.operators.ranking import top_per_group
from forgelens.plans.metrics import (
    COMMITS_THRESHOLD,
    MEMBERS_THRESHOLD,
    actor_days,
    commits_per_actor_day,
    pushes,
)


def daily_commit_bands(events: DataFrame) -> DataFrame:
    """Count daily active developers with no commits, one pushed commit or multiple pushed commits.

    ``other_devs`` counts developers whose commits all come from non-push events.
    """
    daily_commits = F.col("daily_commits")
    pushed_commits = F.col("pushed_commits")
    return (
        actor_days(events)
        .groupBy("events_date")
        .agg(
            F.count("*").alias("active_devs"),
            F.count_if(daily_commits == 0).alias("zero_commit_devs"),
            F.count_if(pushed_commits == 1).alias("one_commit_devs"),
            F.count_if(pushed_commits > 1).alias("multi_commit_devs"),
            F.count_if((daily_commits > 0) & (pushed_commits == 0)).alias("other_devs"),
        )
        .withColumn(
            "zero_commit_share", F.col("zero_commit_devs") / F.col("active_devs")
        )
    )


def actor_activity_profile(events: DataFrame) -> DataFrame:
    """Summarize each actor's activity range, counts for the four metrics, and main repository.

    The main repository is the one the actor pushed to most often, with ties broken by lowest id.
    """
    activity = (
        actor_days(events)
        .groupBy("actor_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("active_days"),
            F.sum("pushed_commits").alias("pushed_commits"),
            F.sum("repos_created").alias("repos_created"),
            F.count_if(F.col("pushed_commits") > COMMITS_THRESHOLD).alias(
                "multi_commit_days"
            ),
            F.count_if(F.col("daily_commits") == 0).alias("zero_commit_days"),
        )
    )
    memberships = (
        pushes(events)
        .groupBy("repo_id", "actor_id")
        .agg(F.count("*").alias("pushes"))
        .transform(shared_by_joins, ["repo_id", "actor_id"])
    )
    large_repos = (
        memberships.groupBy("repo_id")
        .agg(F.count_if(F.col("pushes") > 0).alias("members"))
        .filter(F.col("members") > MEMBERS_THRESHOLD)
    )
    membership_stats = (
        lookup_join(memberships, large_repos, ["repo_id"], "left")
        .groupBy("actor_id")
        .agg(
            F.count("members").alias("large_repos"),
            F.min_by("repo_id", F.struct(-F.col("pushes"), "repo_id")).alias(
                "main_repo_id"
            ),
        )
    )
    return activity.join(membership_stats, "actor_id", "left").fillna(
        0, ["large_repos"]
    )


def top_committers_per_day(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top actors by pushed commits and their share; ties go to the lowest id."""
    commit_pushes = events.filter(is_commit_push())
    top_committers = top_per_group(
        commits_per_actor_day(commit_pushes),
        ["events_date"],
        [F.desc("daily_commits"), "actor_id"],
        top_n,
    )
    daily_totals = commit_pushes.groupBy(event_day().alias("events_date")).agg(
        F.sum("commit_amount").alias("day_commits")
    )
    day_share = F.col("daily_commits") / F.col("day_commits")
    return top_committers.join(daily_totals, "events_date").select(
        "events_date",
        "place",
        "actor_id",
        "daily_commits",
        day_share.alias("day_share"),
    )


def commit_streaks(events: DataFrame) -> DataFrame:
    """Find each committer's longest streak of days with pushed commits, and their longest gap.

    If several streaks tie for longest, the earliest is reported.
    """
    actor_window = Window.partitionBy("actor_id").orderBy("events_date")
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its id.
    commit_days = commits_per_actor_day(events.filter(is_commit_push())).withColumns(
        {
            "streak": F.unix_date("events_date") - F.row_number().over(actor_window),
            "pause": F.datediff("events_date", F.lag("events_date").over(actor_window))
            - 1,
        }
    )
    streaks = commit_days.groupBy("actor_id", "streak").agg(
        F.count("*").cast("int").alias("days"),
        F.min("events_date").alias("start"),
        F.sum("daily_commits").alias("commits"),
        F.max("pause").alias("pause"),
    )
    longest_streak = F.min(F.struct(-F.col("days"), "start", "commits"))
    return streaks.groupBy("actor_id").agg(
        F.count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        longest_streak["start"].alias("longest_start"),
        longest_streak["commits"].alias("longest_commits"),
        F.coalesce(F.max("pause"), F.lit(0)).alias("longest_pause"),
    )


def rolling_active_devs(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active and zero-commit developer counts for rolling windows ending each day.

    An actor is counted once per window, on the active day whose previous active day falls before
    the window starts. Actor-days can therefore be aggregated into a small histogram of gaps
    between active days, and only that histogram is exploded across the windows.
    """
    max_window_days = F.lit(max(window_days))
    has_commits = F.col("daily_commits") > 0
    prior_days_window = (
        Window.partitionBy("actor_id")
        .orderBy("events_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_active = F.max("events_date").over(prior_days_window)
    prev_commit = F.max(F.when(has_commits, F.col("events_date"))).over(
        prior_days_window
    )
    commit_gap = F.least(F.datediff("events_date", prev_commit), max_window_days)
    gap_histogram = (
        commits_per_actor_day(events)
        .select(
            "events_date",
            F.least(F.datediff("events_date", prev_active), max_window_days).alias(
                "active_gap"
            ),
            F.when(has_commits, commit_gap).alias("commit_gap"),
        )
        .groupBy("events_date", "active_gap", "commit_gap")
        .agg(F.count("*").alias("devs"))
    )

    window_lengths = F.explode(F.lit(sorted(set(window_days))))
    position = F.col("position")
    window_end = F.date_add("events_date", F.col("window_days") - position)
    active_devs = F.sum(
        F.when(F.col("active_gap") >= position, F.col("devs")).otherwise(0)
    )
    committers = F.sum(
        F.when(F.col("commit_gap") >= position, F.col("devs")).otherwise(0)
    )
    counts = (
        gap_histogram.withColumn("window_days", window_lengths)
        .withColumn("position", F.explode(F.sequence(F.lit(1), "window_days")))
        .groupBy(window_end.alias("events_date"), "window_days")
        .agg(
            active_devs.alias("active_devs"),
            (active_devs - committers).alias("zero_commit_devs"),
        )
    )
    # The last event date also contributes to windows that end after it, so filter those out.
    max_end_date = F.max("events_date").over(Window.partitionBy("window_days"))
    windows = counts.withColumn(
        "last_day", F.date_add(max_end_date, 1 - F.col("window_days"))
    )
    windows = windows.filter(F.col("events_date") <= F.col("last_day")).drop("last_day")
    return fill_gaps(windows, "events_date", groups=["window_days"])


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Count weekly active and committing developers by cohort (the week they were first seen)."""
    actor_weeks = (
        events.groupBy("actor_id", week_start().alias("week"))
        .agg(F.bool_or(is_commit_push()).alias("committed"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("actor_id")))
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_counts = actor_weeks.groupBy(
        "cohort_week", weeks_later.alias("weeks_later")
    ).agg(
        F.count("*").alias("active_devs"),
        F.count_if("committed").alias("committing_devs"),
    )
    # The whole cohort is active in its first week, so its size equals its maximum weekly count.
    cohort_size = F.max("active_devs").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_devs",
        "committing_devs",
        (F.col("active_devs") / cohort_size).alias("retention"),
    )


def weekly_developer_flow(events: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost developers for every week in the data's date range.

    An active developer is new, retained from the previous week, or returned after a longer gap.
    Developers active in the previous week but not the current one are lost (churned).
    """
    actor_window = Window.partitionBy("actor_id").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(actor_window))
    actor_weeks = (
        events.select("actor_id", week_start().alias("week_start"))
        .distinct()
        .withColumn("gap", gap_days)
        .withColumn("weeks_on", F.explode(F.lit([0, 1])))
    )
    is_current_week = F.col("weeks_on") == 0
    retained_devs = F.count_if(is_current_week & (F.col("gap") == 7))
    report_week = F.date_add("week_start", 7 * F.col("weeks_on")).alias("week_start")
    flows = actor_weeks.groupBy(report_week).agg(
        F.count_if(is_current_week).alias("active_devs"),
        F.count_if(is_current_week & F.isnull("gap")).alias("new_devs"),
        retained_devs.alias("retained_devs"),
        F.count_if(is_current_week & (F.col("gap") > 7)).alias("returned_devs"),
        (F.count_if(~is_current_week) - retained_devs).alias("lost_devs"),
    )
    # Drop the last row, which only holds apparent churn for the week after the data ends.
    flows = flows.withColumn(
        "following", F.lead("week_start").over(Window.orderBy("week_start"))
    )
    return fill_gaps(flows.dropna().drop("following"), "week_start", step=7)
