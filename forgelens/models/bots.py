"""Classify each account as bot or human so automated activity can be excluded from metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import (
    CREATE,
    FORK,
    PULL_REQUEST,
    STAR,
    has_actor,
    is_push,
    is_type,
)
from forgelens.functions.times import event_day
from forgelens.models.fitting import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
    log_and_build_result,
)
from forgelens.plans.metrics import devs_less_than_one_commit_daily
from forgelens.scratch import materialize

# Deterministically hold out one in this many labelled accounts as the test set.
_TEST_FOLD = 5

# Smoothing strength: the number of average pseudo-events added to each actor's behaviour features.
_PRIOR_EVENTS = 10


def score_bots(events: DataFrame, manual_labels: DataFrame) -> ModelResult:
    """Train a classifier on manual labels and give each known actor a ``bot_score`` from 0 to 1.

    An actor has a ``label`` only if all their non-null manual labels agree. The model is fitted
    on the ``train`` split and evaluated on the ``test`` split.
    """
    label, split = F.col("label"), F.col("split_name")
    split_name = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("actor_id") % _TEST_FOLD == 0, "test")
        .otherwise("train")
    )
    actors = materialize(
        _aggregate_actor_behaviour(events)
        .join(_get_unanimous_labels(manual_labels), "actor_id", "left")
        .withColumn("split_name", split_name)
    )
    score = fit_logistic_regression(
        actors.filter(split == "train"), _build_features(actors), label
    )
    scored = actors.select("actor_id", label, split, score.alias("bot_score"))
    test_auc = area_under_roc(scored.filter(split == "test"), F.col("bot_score"), label)
    return log_and_build_result("bot classifier", scored, test_auc=test_auc)


def dashboard_without_bots(
    events: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Count developers with no commits per day, split into people, bots and the unknown actor.

    ``scores`` holds the rows returned by ``score_bots``. Manual labels override model scores.
    """
    is_bot = F.coalesce("label", F.col("bot_score") >= threshold)
    return (
        devs_less_than_one_commit_daily(events)
        .join(scores, "actor_id", "left")
        .groupBy("events_date")
        .agg(
            F.count("*").alias("dev_number"),
            F.count_if(~is_bot).alias("people"),
            F.count_if(is_bot).alias("bots"),
            F.count_if(is_bot.isNull()).alias("unknown"),
        )
    )


def _get_unanimous_labels(manual_labels: DataFrame) -> DataFrame:
    is_unanimous = F.bool_and("is_bot") == F.bool_or("is_bot")
    return manual_labels.groupBy("actor_id").agg(
        F.when(is_unanimous, F.bool_or("is_bot")).alias("label")
    )


def _build_features(actors: DataFrame) -> list[Column]:
    """Build log-scaled volume features and behaviour features shrunk towards the global mean.

    Shrinkage reduces noise for actors with few events: a single Sunday event should not imply
    weekend-only activity.
    """
    volume_cols, behaviour_cols = (
        [F.col(group)[name] for name in actors.schema[group].dataType.names]
        for group in ("amounts", "habits")
    )
    means = actors.agg(*(F.zeroifnull(F.avg(col)) for col in behaviour_cols)).first()
    weight = F.col("amounts.events") / (F.col("amounts.events") + _PRIOR_EVENTS)
    return [
        *map(F.ln, volume_cols),
        *(weight * (col - mean) for col, mean in zip(behaviour_cols, means)),
    ]


def _aggregate_actor_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate activity volume, event type mix and timing for each actor.

    Compared with bots, humans keep more regular hours, are less active at weekends, and star or
    fork more often.
    """
    event_conditions: dict[str, Column] = {
        "pushes": is_push(),
        "single_commit_pushes": is_push() & (F.col("commit_amount") == 1),
        "creations": is_type(CREATE),
        "looks": is_type(STAR, FORK),
        "pull_requests": is_type(PULL_REQUEST),
        "weekend_events": F.weekday(event_day()) >= 5,
    }
    time_angle = (F.hour("created_at") + F.minute("created_at") / 60) * (math.tau / 24)
    daily_activity = (
        events.filter(has_actor())
        .groupBy("actor_id", event_day().alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.sum(F.log1p("commit_amount")).alias("commit_size"),
            F.bit_or(F.expr("shiftleft(1, hour(created_at))")).alias("hours"),
            F.sum(F.sin(time_angle)).alias("sine"),
            F.sum(F.cos(time_angle)).alias("cosine"),
            (F.min("repo_id") != F.max("repo_id")).alias("several_repos"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in event_conditions.items()
            ),
        )
    )
    total_events = F.sum("events")
    # Near 0 if all events occur at the same time of day, near 1 if they are spread over 24 hours.
    circular_variance = 1 - F.hypot(F.sum("sine"), F.sum("cosine")) / total_events
    volume = F.struct(
        total_events.alias("events"),
        F.count("*").alias("days"),
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("span"),
        F.bit_count(F.bit_or("hours")).alias("hours_of_day"),
        F.sum(F.bit_count("hours")).alias("active_hours"),
    )
    behaviour = F.struct(
        circular_variance.alias("clock_spread"),
        (F.count_if("several_repos") / F.count("*")).alias("several_repos"),
        *(
            (F.sum(name) / total_events).alias(name)
            for name in ("commit_size", *event_conditions)
        ),
    )
    return daily_activity.groupBy("actor_id").agg(
        volume.alias("amounts"), behaviour.alias("habits")
    )
