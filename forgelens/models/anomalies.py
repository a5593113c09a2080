"""Rank anomalous actor-days, such as mass repository creation, star campaigns or commit floods.

The baseline is the empirical distribution of each metric over all actor-days. A day is scored by
the tail probabilities of its values, as in Li et al., "ECOD: Unsupervised Outlier Detection Using
Empirical Cumulative Distribution Functions" (2022). This suits zero-inflated, long-tailed counts,
where means and variances are misleading, and it identifies the metric behind each anomaly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.events import (
    DELETE,
    FORK,
    STAR,
    has_actor,
    is_push,
    is_repo_creation,
    is_type,
    pushed_commits,
)
from forgelens.functions.times import event_day
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import rank_all
from forgelens.scratch import Scratch, materialize

_ACTOR_DAY_KEYS = ["actor_id", "events_date"]

# Smooth each actor's baseline by adding this many pseudo-days with zero surprisal.
_PRIOR_DAYS = 5

# Tail probability alone cannot distinguish a maximum from one 100 times larger. For values with a
# tail probability below this threshold, surprisal therefore also grows with magnitude.
_TAIL_SHARE = 0.001


def unusual_actor_days(events: DataFrame, min_score: float = 2.5) -> DataFrame:
    """Return anomalous actor-days ranked by score, with the most anomalous at ``place`` 1.

    The default threshold keeps values reached on about one day in 300; see ``score_actor_days``.
    """
    anomalies = score_actor_days(events).filter(F.col("anomaly_score") >= min_score)
    with Scratch(events.sparkSession) as scratch:
        ranked = rank_all(
            scratch.save(anomalies),
            [],
            [F.desc("anomaly_score"), *_ACTOR_DAY_KEYS],
            scratch,
        )
        return materialize(ranked.select("place", *anomalies.columns))


def score_actor_days(events: DataFrame) -> DataFrame:
    """Return the metrics, ``anomaly_score`` and ``reason`` for each known actor's active days.

    A value's surprisal is -log10 of the fraction of all actor-days with at least that value. The
    actor's mean surprisal on other days is subtracted so that routine bot activity does not outrank
    real incidents. The score is the day's highest adjusted surprisal, and the reason is its metric.
    """
    metrics = {
        "repos_created": F.count_if(is_repo_creation()),
        "stars": F.count_if(is_type(STAR)),
        "forks": F.count_if(is_type(FORK)),
        "deletions": F.count_if(is_type(DELETE)),
        "pushes": F.count_if(is_push()),
        "pushed_commits": F.sum(pushed_commits()),
        "event_count": F.count("*"),
    }
    metric_names = list(metrics)
    actor_days = materialize(
        events.filter(has_actor())
        .groupBy("actor_id", event_day().alias("events_date"))
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    tail_scores = materialize(
        _fit_tail_scores(actor_days.unpivot([], metric_names, "reason", "value"))
    )
    for name in metric_names:
        metric_scores = tail_scores.filter(F.col("reason") == name).select(
            "value", "surprise"
        )
        actor_days = lookup_join(
            actor_days, metric_scores.toDF(name, f"{name}_surprise"), [name], "left"
        )
    return actor_days.withColumn("worst", _top_anomaly(metric_names)).select(
        *_ACTOR_DAY_KEYS, "worst.anomaly_score", "worst.reason", *metric_names
    )


def _fit_tail_scores(metric_values: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed value of each metric."""
    by_metric = Window.partitionBy("reason")
    tail_prob = F.sum("days").over(by_metric.orderBy(F.desc("value"))) / F.sum(
        "days"
    ).over(by_metric)
    tail_start = F.max(F.when(F.col("share") >= _TAIL_SHARE, F.col("value"))).over(
        by_metric
    )
    excess_ratio = F.greatest((F.col("value") + 1) / (tail_start + 1), F.lit(1.0))
    return (
        metric_values.groupBy("reason", "value")
        .agg(F.count("*").alias("days"))
        .withColumn("share", tail_prob)
        .select(
            "reason", "value", F.log10(excess_ratio / F.col("share")).alias("surprise")
        )
    )


def _top_anomaly(metric_names: Sequence[str]) -> Column:
    by_actor = (
        Window.partitionBy("actor_id")
        .orderBy("events_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    baseline_days = F.count("*").over(by_actor) - 1 + _PRIOR_DAYS
    metric_scores = []
    for name in metric_names:
        surprisal = F.col(f"{name}_surprise")
        baseline = (F.sum(surprisal).over(by_actor) - surprisal) / baseline_days
        excess = F.greatest(surprisal - baseline, F.lit(0.0))
        metric_scores.append(
            F.struct(excess.alias("anomaly_score"), F.lit(name).alias("reason"))
        )
    return F.greatest(*metric_scores)
