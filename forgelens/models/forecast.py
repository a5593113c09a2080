"""Forecast each active repository's push count for the next two weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import has_repo
from forgelens.models.fitting import (
    ModelResult,
    days_before_cutoff,
    cutoff_before_last_load,
    fit_ridge_regression,
    log_and_build_result,
)
from forgelens.plans.metrics import pushes
from forgelens.scratch import materialize

HORIZON_DAYS = 14
ACTIVE_WITHIN_DAYS = 28
_LOOKBACKS = (7, HORIZON_DAYS, ACTIVE_WITHIN_DAYS, 56)
_SHIFTS = (0, HORIZON_DAYS, 2 * HORIZON_DAYS)


def forecast_pushes(events: DataFrame, cutoff: date | None = None) -> ModelResult:
    """Forecast push counts for repositories with a push in the four weeks up to the cutoff.

    To avoid leakage, the model is trained on the two 14-day periods before the cutoff, which
    defaults to two weeks before the latest load. Counts span orders of magnitude, so training and
    evaluation use ln(1 + pushes). The error is compared with a naive baseline that repeats the
    last two weeks.
    """
    cutoff = cutoff or cutoff_before_last_load(events, HORIZON_DAYS)
    snapshots = materialize(_build_snapshots(events, cutoff))
    is_current = F.col("shift") == 0
    recent_pushes = F.col(f"pushes_in_{HORIZON_DAYS}")
    log_pushes = fit_ridge_regression(
        snapshots.filter(~is_current),
        _build_features(),
        F.log1p("actual_pushes"),
        F.log1p(recent_pushes),
    )
    forecasts = snapshots.filter(is_current).select(
        "repo_id",
        recent_pushes.alias("recent_pushes"),
        "actual_pushes",
        F.greatest(F.expm1(log_pushes), F.lit(0.0)).alias("predicted_pushes"),
    )
    error, baseline_error = forecasts.agg(
        _rmsle("predicted_pushes"), _rmsle("recent_pushes")
    ).first()
    return log_and_build_result(
        "push forecast", forecasts, error=error, recent_pushes_error=baseline_error
    )


def _build_snapshots(events: DataFrame, cutoff: date | None) -> DataFrame:
    """Build each active repository's history and target as of ``shift`` days before the cutoff."""
    age = F.col("age")

    def sum_pushes_between(min_age: int, max_age: int) -> Column:
        return F.sum(
            F.when(age.between(min_age, max_age), F.col("pushes")).otherwise(0)
        )

    daily_pushes = (
        pushes(events.filter(has_repo()))
        .select("repo_id", days_before_cutoff(cutoff).alias("age"))
        .filter(age.between(-HORIZON_DAYS, max(_SHIFTS) + max(_LOOKBACKS) - 1))
        .groupBy("repo_id", "age")
        .agg(F.count("*").alias("pushes"))
    )
    return (
        daily_pushes.withColumn("shift", F.explode(F.lit(list(_SHIFTS))))
        .withColumn("age", age - F.col("shift"))
        .groupBy("repo_id", "shift")
        .agg(
            F.min(F.when(age >= 0, age)).alias("idle_days"),
            *(
                sum_pushes_between(0, days - 1).alias(f"pushes_in_{days}")
                for days in _LOOKBACKS
            ),
            *(
                F.count_if(age.between(0, days - 1)).alias(f"days_in_{days}")
                for days in _LOOKBACKS
            ),
            sum_pushes_between(-HORIZON_DAYS, -1).alias("actual_pushes"),
        )
        .filter(F.col("idle_days") < ACTIVE_WITHIN_DAYS)
    )


def _build_features() -> list[Column]:
    volume = {days: F.log1p(f"pushes_in_{days}") for days in _LOOKBACKS}
    frequency = {days: F.log1p(f"days_in_{days}") for days in _LOOKBACKS}
    # Volume spread over many days tends to persist, while a single burst does not.
    interaction = volume[ACTIVE_WITHIN_DAYS] * frequency[ACTIVE_WITHIN_DAYS]
    idle_days = F.col("idle_days")
    return [
        *volume.values(),
        *frequency.values(),
        interaction,
        idle_days,
        F.log1p(idle_days),
    ]


def _rmsle(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_pushes")) ** 2))
