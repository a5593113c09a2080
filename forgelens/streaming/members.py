"""Exact streaming member counts, with a one-time notice when a repository exceeds the threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forgelens.functions.times import event_month
from forgelens.operators.joins import join_events
from forgelens.operators.ranking import top_per_group
from forgelens.plans.metrics import MEMBERS_THRESHOLD, pushes
from forgelens.schema import INT, LONG, TIME, build_schema
from forgelens.streaming.runner import MicroBatch, for_each_batch
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.table import TableLayout, Table

_REPO_BUCKETS = 32
_MEMBER_KEYS = ["repo_id", "actor_id"]
_LARGE_REPO_MIN_MEMBERS = MEMBERS_THRESHOLD + 1
_REPO_BUCKETING = {"bucket": lambda: F.pmod(F.hash("repo_id"), F.lit(_REPO_BUCKETS))}
_REPO_STATS = build_schema(repo_id=LONG, count_distinct_actors=LONG, passed_ten_at=TIME)
_MEMBER_LIST = ArrayType(build_schema(joined_at=TIME, actor_id=LONG))

# One row per member, plus one for each late-arriving push that moves their `joined_at` earlier.
FIRST_PUSHES = TableLayout(
    name="live_first_pushes",
    columns=build_schema(
        repo_id=LONG, actor_id=LONG, joined_at=TIME, batch=LONG, bucket=INT
    ),
    partition_by=("bucket",),
    sort_by=("repo_id", "actor_id"),
    derived=_REPO_BUCKETING,
)

LARGE_REPOS = TableLayout(
    name="live_large_repos",
    columns=build_schema(*_REPO_STATS, earliest=_MEMBER_LIST, bucket=INT),
    partition_by=("bucket",),
    sort_by=("repo_id",),
    derived=_REPO_BUCKETING,
)

NOTICES = TableLayout(
    name="live_large_repo_notices",
    columns=build_schema(*_REPO_STATS, event_month=INT),
    partition_by=("event_month",),
    sort_by=("repo_id",),
    derived={"event_month": lambda: event_month("passed_ten_at")},
)


def track_repo_members(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> DataFrame:
    """Track repositories with more than ten members, and when the eleventh member joined.

    ``live_large_repo_notices`` gets one row per repository, with its stats when it crossed the
    threshold. Members are stored as rows because a per-repository set would have to fit in one
    task. Each large repository's row holds only its count and eleven earliest members, and is
    updated incrementally. Each batch reads its repositories' buckets once.
    """
    first_pushes_table = Table(warehouse, FIRST_PUSHES).for_writing()
    large_repos_table = Table(warehouse, LARGE_REPOS).for_writing()
    notices_table = Table(warehouse, NOTICES).for_writing()

    def process_batch(batch: MicroBatch) -> None:
        materialize = batch.scratch.save
        batch_members = materialize(
            batch.rows.groupBy(*_MEMBER_KEYS).agg(
                F.min("created_at").alias("joined_at")
            )
        )
        buckets = first_pushes_table.partitions_of(
            batch_members.withColumn("bucket", _REPO_BUCKETING["bucket"]())
        )
        large_repos = large_repos_table.read(buckets)
        prior_pushes = first_pushes_table.read(buckets).filter(~batch.added())
        stored_members = materialize(
            _select_relevant_members(prior_pushes, batch_members, large_repos, batch)
        )
        member_updates = materialize(
            _find_member_updates(batch_members, stored_members)
        )
        repo_updates = materialize(
            _recompute_large_repos(
                member_updates, stored_members.filter(~F.col("is_large")), large_repos
            )
        )

        batch.add_to(first_pushes_table, member_updates)
        notices_table.insert_missing(
            repo_updates.join(large_repos, "repo_id", "left_anti")
        )
        large_repos_table.upsert(repo_updates, ["repo_id"], progress=batch.receipt)

    for_each_batch(
        pushes(events).select(*_MEMBER_KEYS, "created_at"),
        large_repos_table,
        process_batch,
        interval,
    )
    return large_repos_table.read().select(*_REPO_STATS.names)


def _select_relevant_members(
    stored_members: DataFrame,
    batch_members: DataFrame,
    large_repos: DataFrame,
    batch: MicroBatch,
) -> DataFrame:
    """Return the stored members of the batch's repositories.

    For large repositories, only members that appear in the batch are included.
    """
    large_repo_flags = large_repos.select("repo_id", F.lit(True).alias("is_large"))
    affected_repos = (
        batch_members.select("repo_id")
        .distinct()
        .join(large_repo_flags, "repo_id", "left")
        .fillna(False)
    )
    return (
        join_events(stored_members, batch.scratch.save(affected_repos), ["repo_id"])
        .join(
            batch_members.withColumnRenamed("joined_at", "seen_at"),
            _MEMBER_KEYS,
            "left",
        )
        .filter(~F.col("is_large") | F.isnotnull("seen_at"))
        .groupBy(*_MEMBER_KEYS, "is_large")
        .agg(F.min("joined_at").alias("joined_at"))
    )


def _find_member_updates(
    batch_members: DataFrame, stored_members: DataFrame
) -> DataFrame:
    """Return new members (``added`` = 1) and existing members with an earlier ``joined_at``."""
    joined = batch_members.join(
        stored_members.select(*_MEMBER_KEYS, F.col("joined_at").alias("known_at")),
        _MEMBER_KEYS,
        "left",
    )
    updates = joined.filter(
        F.isnull("known_at") | (F.col("joined_at") < F.col("known_at"))
    )
    return updates.select(
        *_MEMBER_KEYS, "joined_at", F.isnull("known_at").cast(LONG).alias("added")
    )


def _recompute_large_repos(
    member_updates: DataFrame, small_repo_members: DataFrame, large_repos: DataFrame
) -> DataFrame:
    """Recompute stats for repositories that have member updates and more than ten members."""
    updated_repos = member_updates.select("repo_id").distinct()
    large_repos = large_repos.join(updated_repos, "repo_id", "left_semi")
    small_repo_members = small_repo_members.join(
        updated_repos, "repo_id", "left_semi"
    ).select(*_MEMBER_KEYS, "joined_at", F.lit(1))
    combined_members = member_updates.union(small_repo_members)
    counts = (
        combined_members.select("repo_id", "added")
        .union(large_repos.select("repo_id", "count_distinct_actors"))
        .groupBy("repo_id")
        .agg(F.sum("added").alias("count_distinct_actors"))
    )
    members = (
        combined_members.drop("added")
        .unionByName(large_repos.select("repo_id", F.inline("earliest")))
        .groupBy(*_MEMBER_KEYS)
        .agg(F.min("joined_at").alias("joined_at"))
    )
    return (
        top_per_group(
            members, ["repo_id"], ["joined_at", "actor_id"], _LARGE_REPO_MIN_MEMBERS
        )
        .groupBy("repo_id")
        .agg(
            F.max("joined_at").alias("passed_ten_at"),
            F.collect_list(F.struct("joined_at", "actor_id")).alias("earliest"),
        )
        .filter(F.size("earliest") == _LARGE_REPO_MIN_MEMBERS)
        .join(counts, "repo_id")
    )
