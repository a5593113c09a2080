"""Predict which recently active developers will be inactive for the next four weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import has_actor
from forgelens.models.fitting import (
    ModelResult,
    days_before_cutoff,
    area_under_roc,
    cutoff_before_last_load,
    fit_logistic_regression,
    log_and_build_result,
)
from forgelens.scratch import materialize

HORIZON_DAYS = 28
_LOOKBACKS = (7, 14, 28, 56)


def predict_churn(events: DataFrame, cutoff: date | None = None) -> ModelResult:
    """Return churn scores and outcomes for actors active in the four weeks up to the cutoff.

    To avoid leakage, the model is trained on a snapshot from four weeks earlier, whose labels are
    known by the cutoff. The cutoff defaults to four weeks before the latest load. The model's AUC
    is compared with a baseline that ranks by idle days alone.
    """
    cutoff = cutoff or cutoff_before_last_load(events, HORIZON_DAYS)
    snapshots = materialize(_build_snapshots(events, cutoff))
    churned = F.col("churned")
    is_current = F.col("shift") == 0
    score = fit_logistic_regression(
        snapshots.filter(~is_current), _build_features(), churned
    )
    scored = snapshots.filter(is_current).select(
        "actor_id", "idle_days", churned, score.alias("churn_score")
    )
    return log_and_build_result(
        "churn model",
        scored,
        auc=area_under_roc(scored, F.col("churn_score"), churned),
        idle_days_auc=area_under_roc(
            scored, F.col("idle_days") / HORIZON_DAYS, churned
        ),
    )


def _build_snapshots(events: DataFrame, cutoff: date | None) -> DataFrame:
    """Build each active actor's history and churn label as of ``shift`` days before the cutoff."""
    age, max_lookback = F.col("age"), max(_LOOKBACKS)
    active_days = (
        events.filter(has_actor())
        .select("actor_id", days_before_cutoff(cutoff).alias("age"))
        .filter(age.between(-HORIZON_DAYS, HORIZON_DAYS + max_lookback - 1))
        .distinct()
    )
    lookback_age = F.when(age.between(0, max_lookback - 1), age)
    return (
        active_days.withColumn("shift", F.explode(F.lit([0, HORIZON_DAYS])))
        .withColumn("age", age - F.col("shift"))
        .groupBy("actor_id", "shift")
        .agg(
            F.min(lookback_age).alias("idle_days"),
            F.max(lookback_age).alias("tenure"),
            *(
                F.count_if(lookback_age < days).alias(f"active_in_{days}")
                for days in _LOOKBACKS
            ),
            (F.count_if(age.between(-HORIZON_DAYS, -1)) == 0).alias("churned"),
        )
        .filter(F.col("idle_days") < HORIZON_DAYS)
    )


def _build_features() -> list[Column]:
    idle_days = F.col("idle_days")
    tenure = F.col("tenure")
    active_days = [F.col(f"active_in_{days}") for days in _LOOKBACKS]
    # Inactivity is a stronger signal for frequent users, so estimate the active days missed.
    missed_days = idle_days * active_days[-1] / (tenure - idle_days + 7)
    return [idle_days, *map(F.log1p, (idle_days, tenure, missed_days, *active_days))]
