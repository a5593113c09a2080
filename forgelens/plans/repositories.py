"""Repository activity reports. A repository's members are the actors who pushed to it.

To avoid skew, window functions run over daily aggregates or histograms, never over raw events or
members, where a single repository may account for a large share of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.events import (
    CREATE,
    DELETE,
    FORK,
    PULL_REQUEST,
    STAR,
    has_actor,
    has_repo,
    is_commit_push,
    is_push,
    is_repo_creation,
    is_type,
    pushed_commits,
)
from forgelens.functions.times import (
    event_day,
    event_month,
    previous_month,
    seconds_between,
)
from forgelens.operators.joins import join_events, lookup_join, shared_by_joins
from forgelens.operators.ranking import top_per_group
from forgelens.plans.metrics import MEMBERS_THRESHOLD, pushes
from forgelens.scratch import materialize


def repo_activity_profile(events: DataFrame) -> DataFrame:
    """Summarize each repository's activity range, creator, members, commits, stars and branches."""
    is_branch = F.col("ref_type") == "branch"
    repo_actor_stats = events.groupBy("repo_id", "actor_id").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count("*").alias("events"),
        F.min(_time_if(is_repo_creation())).alias("founded_at"),
        F.bool_or(is_push()).alias("is_member"),
        F.sum(pushed_commits()).alias("commits"),
        F.bool_or(is_type(STAR)).alias("has_starred"),
        F.count_if(is_type(CREATE) & is_branch).alias("created"),
        F.count_if(is_type(DELETE) & is_branch).alias("deleted"),
    )
    return repo_actor_stats.groupBy("repo_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("event_count"),
        _earliest("founded_at")["actor_id"].alias("creator_id"),
        F.count_if("is_member").alias("member_count"),
        F.sum("commits").alias("pushed_commits"),
        F.count_if("has_starred").alias("star_count"),
        F.sum("created").alias("branches_created"),
        F.sum("deleted").alias("branches_deleted"),
    )


def top_repos_per_month(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's top repositories by member count, with their previous month's rank.

    Ties are broken by most pushed commits, then lowest id. To avoid ranking a full month, the
    previous rank is computed by counting the repositories that sorted at or ahead of each one.
    """
    monthly_stats = (
        pushes(events)
        .groupBy(event_month().alias("event_month"), "repo_id")
        .agg(
            F.count_distinct("actor_id").alias("member_count"),
            F.sum("commit_amount").alias("pushed_commits"),
        )
        .withColumn("month_before", previous_month("event_month"))
        .transform(shared_by_joins, ["event_month", "month_before", "repo_id"])
    )
    order_by = [-F.col("member_count"), -F.col("pushed_commits"), F.col("repo_id")]
    top_repos = top_per_group(monthly_stats, ["event_month"], order_by, top_n)

    # Each broadcast DataFrame has at most `top_n` rows per month.
    join_keys = ["month_before", "repo_id"]
    repo_sort_keys = monthly_stats.select(
        F.col("event_month").alias("month_before"),
        "repo_id",
        F.struct(*order_by).alias("standing"),
    )
    returning_repos = repo_sort_keys.join(
        F.broadcast(top_repos.select(*join_keys)), join_keys
    )
    previous_ranks = (
        repo_sort_keys.select("month_before", F.col("standing").alias("rival"))
        .join(F.broadcast(returning_repos), "month_before")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_place"))
    )
    return top_repos.join(F.broadcast(previous_ranks), join_keys, "left").select(
        "event_month",
        F.col("place").cast("long"),
        "repo_id",
        "member_count",
        "pushed_commits",
        "previous_place",
    )


def repo_member_growth(events: DataFrame) -> DataFrame:
    """Compute daily member growth for repos with over ten members; flag the day each passed ten."""
    daily_new_members = (
        pushes(events)
        .groupBy("repo_id", "actor_id")
        .agg(event_day(F.min("created_at")).alias("events_date"))
        .groupBy("repo_id", "events_date")
        .agg(F.count("*").alias("new_members"))
    )
    running_window = Window.partitionBy("repo_id").orderBy("events_date")
    repo_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.col("total_members")
    passed_ten = (total > MEMBERS_THRESHOLD) & (
        total - F.col("new_members") <= MEMBERS_THRESHOLD
    )
    return (
        daily_new_members.withColumns(
            {
                "total_members": F.sum("new_members").over(running_window),
                "final_members": F.sum("new_members").over(repo_window),
            }
        )
        .filter(F.col("final_members") > MEMBERS_THRESHOLD)
        .select(
            "repo_id",
            "events_date",
            "new_members",
            total,
            passed_ten.alias("passed_ten"),
        )
    )


def repo_commit_concentration(events: DataFrame) -> DataFrame:
    """Measure how concentrated each repository's commits are among its top committers.

    ``bus_factor`` is the minimum number of committers who together pushed more than half of the
    commits. Committers are bucketed by commit count, so n commits yield at most sqrt(2n) buckets.
    """
    histogram = (
        events.filter(is_commit_push())
        .groupBy("repo_id", "actor_id")
        .agg(F.sum("commit_amount").alias("commits_each"))
        .groupBy("repo_id", "commits_each")
        .agg(F.count("*").alias("committers"), F.min("actor_id").alias("least_actor"))
        .withColumn("commits", F.col("committers") * F.col("commits_each"))
    )
    running_window = Window.partitionBy("repo_id").orderBy(F.desc("commits_each"))
    repo_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_histogram = histogram.withColumns(
        {
            "total": F.sum("commits").over(repo_window),
            "above": F.sum("commits").over(running_window) - F.col("commits"),
        }
    )
    num_needed = F.expr("(total div 2 - above) div commits_each + 1")
    num_included = F.when(
        2 * F.col("above") <= F.col("total"), F.least("committers", num_needed)
    )
    return cumulative_histogram.groupBy("repo_id").agg(
        F.sum("committers").alias("committer_count"),
        F.sum("commits").alias("pushed_commits"),
        F.max_by("least_actor", "commits_each").alias("top_actor_id"),
        (F.max("commits_each") / F.sum("commits")).alias("top_share"),
        F.sum(num_included).alias("bus_factor"),
    )


def creation_to_first_push(events: DataFrame) -> DataFrame:
    """Find each created repository's first push at or after creation, and the elapsed time.

    Timestamp ties are broken by lowest actor id. One aggregation resolves nearly every repository.
    Pushes are rescanned only for repositories with a push timestamped before their creation, and
    these are few enough to join without shuffling the events.
    """
    repo_events = events.filter(has_repo() & (is_push() | is_repo_creation()))
    creation, push = F.col("creation"), F.col("push")
    first_events = materialize(
        repo_events.groupBy("repo_id", "actor_id")
        .agg(
            F.min(_time_if(~is_push())).alias("creation"),
            F.min(_time_if(is_push())).alias("push"),
        )
        .groupBy("repo_id")
        .agg(_earliest("creation").alias("creation"), _earliest("push").alias("push"))
        .filter(creation.isNotNull())
    )
    pushed_before_creation = push["time"] < creation["time"]
    unresolved_repos = first_events.filter(pushed_before_creation).select(
        "repo_id", creation
    )
    later_pushes = (
        join_events(pushes(repo_events), unresolved_repos, ["repo_id"])
        .filter(F.col("created_at") >= creation["time"])
        .groupBy("repo_id")
        .agg(_earliest("created_at").alias("later_push"))
    )
    first_push = F.when(pushed_before_creation, F.col("later_push")).otherwise(push)
    return first_events.join(later_pushes, "repo_id", "left").select(
        "repo_id",
        creation["time"].alias("repo_created_at"),
        creation["actor_id"].alias("creator_id"),
        first_push["time"].alias("first_push_at"),
        first_push["actor_id"].alias("first_pusher_id"),
        seconds_between(creation["time"], first_push["time"]).alias("wait_seconds"),
    )


def star_fork_pull_funnel(events: DataFrame) -> DataFrame:
    """Count each repository's actors at each funnel stage: star, then fork, then pull request.

    Equal timestamps count as in order. An actor reaches the last stage if and only if one of their
    forks falls between their first star and last pull request. Checking the last fork is usually
    enough; earlier forks are checked only when it comes after the last pull request.
    """
    keys = ["repo_id", "actor_id"]
    funnel_events = events.filter(
        has_actor() & has_repo() & is_type(STAR, FORK, PULL_REQUEST)
    )
    first_star, last_fork, last_pull = map(
        F.col, ("first_star", "last_fork", "last_pull")
    )
    stargazers = (
        funnel_events.groupBy(*keys)
        .agg(
            F.min(_time_if(is_type(STAR))).alias("first_star"),
            F.max(_time_if(is_type(FORK))).alias("last_fork"),
            F.max(_time_if(is_type(PULL_REQUEST))).alias("last_pull"),
        )
        .filter(first_star.isNotNull())
    )
    stage_counts = stargazers.groupBy("repo_id").agg(
        F.count("*").alias("starred"),
        F.count_if(last_fork >= first_star).alias("forked"),
        F.count_if(last_fork.between(first_star, last_pull)).alias("after_last_fork"),
    )
    unresolved_actors = stargazers.filter(
        (first_star <= last_pull) & (last_pull < last_fork)
    )
    forks = funnel_events.filter(is_type(FORK)).select(*keys, "created_at").distinct()
    earlier_fork_counts = (
        lookup_join(forks, unresolved_actors, keys)
        .filter(F.col("created_at").between(first_star, last_pull))
        .groupBy("repo_id")
        .agg(F.count_distinct("actor_id").alias("after_earlier_fork"))
    )
    converted_count = F.col("after_last_fork") + F.zeroifnull("after_earlier_fork")
    return stage_counts.join(earlier_fork_counts, "repo_id", "left").select(
        "repo_id", "starred", "forked", converted_count.alias("pulled")
    )


def trending_repos(
    events: DataFrame, min_stars: int = 5, min_lift: float = 3
) -> DataFrame:
    """Find days when a repository's distinct stargazers spiked above the prior 7-day average.

    ``lift`` is the ratio to that average, or null if the prior seven days had no stars.
    """
    prior_week_window = (
        Window.partitionBy("repo_id")
        .orderBy(F.unix_date("events_date"))
        .rangeBetween(-7, -1)
    )
    stars = F.col("star_count")
    prior_stars = F.col("prior_stars")
    return (
        events.filter(is_type(STAR))
        .groupBy("repo_id", event_day().alias("events_date"))
        .agg(F.count_distinct("actor_id").alias("star_count"))
        .withColumn(
            "prior_stars", F.coalesce(F.sum(stars).over(prior_week_window), F.lit(0))
        )
        .filter((stars >= min_stars) & (7 * stars >= min_lift * prior_stars))
        .withColumn("lift", F.try_divide(7 * stars, prior_stars))
    )


def _time_if(condition: Column) -> Column:
    return F.when(condition, F.col("created_at"))


def _earliest(time_col: str) -> Column:
    """Return a group's earliest (time, actor_id), or null if none; ties go to the lowest id."""
    return F.min(
        F.when(
            F.isnotnull(time_col), F.struct(F.col(time_col).alias("time"), "actor_id")
        )
    )
