"""Entry points that run the metrics and reports on the event table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.functions.times import event_day, event_month
from forgelens.plans import developers, estimates, metrics, overviews, repositories
from forgelens.sources.tables import stored_events


def push_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored push events."""
    return metrics.pushes(stored_events(spark, data_dir))


def repo_creation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored repository creation events."""
    return metrics.repo_creations(stored_events(spark, data_dir))


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date and load date of each stored event."""
    events = stored_events(spark, data_dir)
    return events.select(
        "id", "created_at", "load_date", event_day().alias("events_date")
    )


def event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month partition of each stored event."""
    events = stored_events(spark, data_dir)
    return events.select("id", "created_at", event_month().alias("event_month"))


def creations_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repository creation events per actor, with no threshold applied."""
    return metrics.creations_per_actor(stored_events(spark, data_dir))


def commits_per_actor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum commits per active developer-day, with no threshold applied."""
    return metrics.commits_per_actor_day(stored_events(spark, data_dir))


def members_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per repository, with no threshold applied."""
    return metrics.members_per_repo(stored_events(spark, data_dir))


def multi_commit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return developer-days above the commit threshold, unsorted."""
    return metrics.multi_commit_days(stored_events(spark, data_dir))


def sorted_pushed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pushed commits per developer-day, sorted by actor and commit count."""
    daily_commits = metrics.commits_per_actor_day(
        metrics.pushes(stored_events(spark, data_dir))
    )
    return metrics.sort_by_actor_and_commits(daily_commits)


def devs_own_more_than_one_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return developers who created more than one repository."""
    return metrics.devs_own_more_than_one_repo(stored_events(spark, data_dir))


def devs_more_than_one_commit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return developer-days with more than one pushed commit, sorted by actor and commit count."""
    return metrics.devs_more_than_one_commit_daily(stored_events(spark, data_dir))


def devs_less_than_one_commit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return developer-days with activity but no commits."""
    return metrics.devs_less_than_one_commit_daily(stored_events(spark, data_dir))


def repo_more_than_ten_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories that more than ten developers have pushed to."""
    return metrics.repo_more_than_ten_members(stored_events(spark, data_dir))


def daily_commit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's developers with zero, one and multiple commits."""
    return developers.daily_commit_bands(stored_events(spark, data_dir))


def actor_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity summary row per developer."""
    return developers.actor_activity_profile(stored_events(spark, data_dir))


def top_committers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 developers by pushed commits."""
    return developers.top_committers_per_day(stored_events(spark, data_dir))


def commit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each developer's longest streak of consecutive days with commits."""
    return developers.commit_streaks(stored_events(spark, data_dir))


def rolling_active_devs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active developers in rolling 1-, 7- and 28-day windows ending on each day."""
    return developers.rolling_active_devs(stored_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of new developers."""
    return developers.weekly_retention_cohorts(stored_events(spark, data_dir))


def weekly_developer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's new, retained, returned and lost developers."""
    return developers.weekly_developer_flow(stored_events(spark, data_dir))


def repo_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity summary row per repository."""
    return repositories.repo_activity_profile(stored_events(spark, data_dir))


def top_repos_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 repositories by member count."""
    return repositories.top_repos_per_month(stored_events(spark, data_dir))


def repo_member_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily member growth for repositories with more than ten members."""
    return repositories.repo_member_growth(stored_events(spark, data_dir))


def repo_commit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's commits are among its top committers."""
    return repositories.repo_commit_concentration(stored_events(spark, data_dir))


def creation_to_first_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each repository's creation to its first push."""
    return repositories.creation_to_first_push(stored_events(spark, data_dir))


def star_fork_pull_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's conversion funnel from star to fork to pull request."""
    return repositories.star_fork_pull_funnel(stored_events(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a repository's stars spiked relative to the previous week's daily average."""
    return repositories.trending_repos(stored_events(spark, data_dir))


def monthly_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all four metrics by month."""
    return overviews.monthly_metric_summary(stored_events(spark, data_dir))


def metric_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each metric would return at alternative thresholds."""
    return overviews.metric_threshold_sweep(stored_events(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by day, month and all time, per event type and overall."""
    return overviews.activity_rollup(stored_events(spark, data_dir))


def approx_repo_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each repository's distinct members and distinct actors."""
    return estimates.repo_audience(stored_events(spark, data_dir))


def approx_daily_commit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of pushed commits per developer."""
    return estimates.daily_commit_quantiles(stored_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which actors and repositories account for at least 1% of a month's events."""
    return estimates.heavy_hitters(stored_events(spark, data_dir))
