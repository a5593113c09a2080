"""The four published metrics, the dashboard series, and their underlying aggregates.

Rows are not deduplicated, and the unknown id 0 is treated like any other id. Thresholds are
exclusive, so a day with exactly one commit appears in neither daily metric.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import is_push, is_repo_creation, pushed_commits
from forgelens.functions.times import event_day
from forgelens.statements import sql_text

# A metric includes only rows whose value exceeds its threshold.
REPOS_THRESHOLD = 1
COMMITS_THRESHOLD = 1
MEMBERS_THRESHOLD = 10


def pushes(events: DataFrame) -> DataFrame:
    """Filter to push events, including pushes with no commits."""
    return events.filter(is_push())


def repo_creations(events: DataFrame) -> DataFrame:
    """Filter to repository creation events."""
    return events.filter(is_repo_creation())


def creations_per_actor(events: DataFrame) -> DataFrame:
    """Count repository creation events per actor; the same repository can count more than once."""
    return (
        repo_creations(events)
        .groupBy("actor_id")
        .agg(F.count("*").alias("repo_created_count"))
    )


def commits_per_actor_day(events: DataFrame) -> DataFrame:
    """Sum the commits in the given events by actor and event date."""
    return events.groupBy(event_day().alias("events_date"), "actor_id").agg(
        F.sum("commit_amount").alias("daily_commits")
    )


def members_per_repo(events: DataFrame) -> DataFrame:
    """Compute each repository's exact member count: the distinct actors who ever pushed to it."""
    return (
        pushes(events)
        .groupBy("repo_id")
        .agg(F.count_distinct("actor_id").alias("count_distinct_actors"))
    )


def actor_days(events: DataFrame) -> DataFrame:
    """Aggregate events by actor and day, computing the inputs to the three developer metrics."""
    return events.groupBy(event_day().alias("events_date"), "actor_id").agg(
        F.count("*").alias("event_count"),
        F.sum("commit_amount").alias("daily_commits"),
        F.sum(pushed_commits()).alias("pushed_commits"),
        F.count_if(is_repo_creation()).alias("repos_created"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def devs_own_more_than_one_repo(
    events: DataFrame, threshold: int = REPOS_THRESHOLD
) -> DataFrame:
    """Return developers who created more than ``threshold`` repositories over all time."""
    return creations_per_actor(events).filter(F.col("repo_created_count") > threshold)


def multi_commit_days(
    events: DataFrame, threshold: int = COMMITS_THRESHOLD
) -> DataFrame:
    """Return developer-days with more than ``threshold`` pushed commits, unsorted."""
    return commits_per_actor_day(pushes(events)).filter(
        F.col("daily_commits") > threshold
    )


def sort_by_actor_and_commits(daily_commits: DataFrame) -> DataFrame:
    """Sort developer-days by actor, then commit count, then date."""
    return daily_commits.orderBy("actor_id", "daily_commits", "events_date")


def devs_more_than_one_commit_daily(
    events: DataFrame, threshold: int = COMMITS_THRESHOLD
) -> DataFrame:
    """Return developer-days with over ``threshold`` pushed commits, sorted by actor and commits."""
    return sort_by_actor_and_commits(multi_commit_days(events, threshold))


def devs_less_than_one_commit_daily(events: DataFrame) -> DataFrame:
    """Return developer-days that have at least one event of any type but no commits."""
    return commits_per_actor_day(events).filter(F.col("daily_commits") < 1)


def repo_more_than_ten_members(
    events: DataFrame, threshold: int = MEMBERS_THRESHOLD
) -> DataFrame:
    """Return repositories that more than ``threshold`` developers have pushed to over all time."""
    return members_per_repo(events).filter(F.col("count_distinct_actors") > threshold)


def devs_per_day(developer_days: DataFrame) -> DataFrame:
    """Count the developers in a daily metric by date. Dates with no developers are omitted."""
    counts = developer_days.groupBy("events_date").agg(
        F.count("actor_id").alias("dev_number")
    )
    return counts.select("dev_number", "events_date")


@dataclass(frozen=True, kw_only=True)
class Metric:
    """A metric that is published as a view, defined by ``sql/<name>.sql``.

    ``entity`` and ``value`` are column names; ``lists`` is the filter predicate on the value.
    """

    name: str
    entity: str
    value: str
    lists: Callable[[Column], Column]
    daily: bool = False

    @property
    def sql(self) -> str:
        """The view's query, which reads from the ``archive_events`` relation."""
        return sql_text(__package__, self.name)

    def common_key(self) -> list[Column]:
        """Return the composite key columns that uniquely identify a row across all metrics."""
        period = F.col("events_date").cast("string") if self.daily else F.lit("all")
        return [
            F.lit(self.name).alias("view_name"),
            period.alias("period"),
            F.col(self.entity).alias("entity_id"),
        ]


MULTI_REPO_DEVS = Metric(
    name="devs_own_more_than_one_repo",
    entity="actor_id",
    value="repo_created_count",
    lists=lambda repo_count: repo_count > REPOS_THRESHOLD,
)
MULTI_COMMIT_DEVS = Metric(
    name="devs_more_than_one_commit_daily",
    entity="actor_id",
    value="daily_commits",
    lists=lambda commit_count: commit_count > COMMITS_THRESHOLD,
    daily=True,
)
ZERO_COMMIT_DEVS = Metric(
    name="devs_less_than_one_commit_daily",
    entity="actor_id",
    value="daily_commits",
    lists=lambda commit_count: commit_count < 1,
    daily=True,
)
LARGE_REPOS = Metric(
    name="repo_more_than_ten_members",
    entity="repo_id",
    value="count_distinct_actors",
    lists=lambda member_count: member_count > MEMBERS_THRESHOLD,
)

METRICS = (MULTI_REPO_DEVS, MULTI_COMMIT_DEVS, ZERO_COMMIT_DEVS, LARGE_REPOS)
