"""Approximate aggregates from mergeable sketches, for overviews rather than metric thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import is_commit_push, is_push
from forgelens.functions.times import event_day, event_month, week_start
from forgelens.plans.metrics import commits_per_actor_day, pushes

# HyperLogLog sketches of 2^14 registers: at most 16 KB, with a standard error of 0.8%. Small sets
# use a sparse representation and are nearly exact.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def repo_audience(events: DataFrame) -> DataFrame:
    """Estimate each repository's distinct members and distinct actors in a single shuffle."""
    return events.groupBy("repo_id").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(_actor_hll_sketch(is_push())).alias("approx_members"),
        F.hll_sketch_estimate(_actor_hll_sketch(F.lit(True))).alias("approx_audience"),
    )


def daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Compute each day's event count and HLL sketches of its active and committing actors."""
    return events.groupBy(event_day().alias("events_date")).agg(
        F.count("*").alias("event_count"),
        _actor_hll_sketch(F.lit(True)).alias("active"),
        _actor_hll_sketch(is_commit_push()).alias("committing"),
    )


def active_devs_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active and committing developers per day, week, month and over all time."""
    day = F.col("events_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("approx_active"),
            F.hll_sketch_estimate(F.hll_union_agg("committing")).alias(
                "approx_committing"
            ),
        )
        .drop("start")
    )


def daily_commit_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of pushed commits per developer."""
    quantiles = F.percentile_approx(
        "daily_commits", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        commits_per_actor_day(pushes(events))
        .groupBy("events_date")
        .agg(
            F.count("*").alias("dev_count"),
            F.max("daily_commits").alias("max_commits"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find actors and repositories that account for at least ``min_share`` of a month's events.

    Each task keeps a fixed-size frequent-items sketch per month, with an error below a quarter of
    ``min_share``. Filtering at ``0.75 * min_share`` therefore returns every id that reaches
    ``min_share``, and none below half of it.
    """
    cutoff = 0.75 * min_share
    top_k = F.lit(int(2 / min_share) + 1)
    max_tracked = F.lit(int(20 / min_share))
    monthly = events.groupBy(event_month().alias("event_month")).agg(
        F.count("*").alias("month_events"),
        F.call_function("approx_top_k", F.col("actor_id"), top_k, max_tracked).alias(
            "actor"
        ),
        F.call_function("approx_top_k", F.col("repo_id"), top_k, max_tracked).alias(
            "repo"
        ),
    )
    return (
        monthly.unpivot(
            ["event_month", "month_events"], ["actor", "repo"], "entity_kind", "items"
        )
        .select(
            "event_month",
            "entity_kind",
            "month_events",
            F.inline("items").alias("entity_id", "approx_events"),
        )
        .filter(F.col("approx_events") >= cutoff * F.col("month_events"))
        .select(
            "event_month", "entity_kind", "entity_id", "month_events", "approx_events"
        )
    )


def _actor_hll_sketch(condition: Column) -> Column:
    return F.hll_sketch_agg(F.when(condition, F.col("actor_id")), SKETCH_PRECISION)
