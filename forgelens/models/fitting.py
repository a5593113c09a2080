"""Shared model utilities for cutoff dates, training and evaluation."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.times import event_day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Model predictions and evaluation metrics on held-out data. Undefined metrics are None."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def log_and_build_result(
    model_name: str, predictions: DataFrame, **metrics: float | None
) -> ModelResult:
    """Log a model's evaluation metrics and return them with its predictions."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return ModelResult(predictions, metrics)


def cutoff_before_last_load(events: DataFrame, holdout_days: int) -> date | None:
    """Return the date ``holdout_days`` before the latest load, or None if there are no events."""
    (last_load,) = events.agg(F.max("load_date")).first()
    return last_load and last_load - timedelta(days=holdout_days)


def days_before_cutoff(cutoff: date | None) -> Column:
    """Return the number of days from an event to the cutoff, negative for events after it."""
    return F.datediff(F.lit(cutoff), event_day())


def fit_logistic_regression(
    train_df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Fall back to a constant 0.5 unless the training data contains both classes.
    """
    if not all(train_df.agg(F.count_if(label), F.count_if(~label)).first()):
        return F.lit(0.5)
    model = LogisticRegression(regParam=3e-3, tol=1e-4).fit(
        _assemble_training_data(train_df, features, label)
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_ridge_regression(
    train_df: DataFrame, features: list[Column], target: Column, fallback: Column
) -> Column:
    """Fit a ridge regression in one pass and return the prediction as a column expression.

    Return ``fallback`` if the training data is empty.
    """
    if train_df.isEmpty():
        return fallback
    regression = LinearRegression(regParam=1e-3, solver="normal")
    return _linear_predictor(
        regression.fit(_assemble_training_data(train_df, features, target)), features
    )


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as 0.5.

    Distinct scores are range-partitioned and concordant pairs are counted within each partition,
    so only one row per partition is collected to the driver.
    """
    counts_by_score = df.groupBy(score.alias("score")).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("slice").orderBy("score")
    )
    partition_totals = (
        counts_by_score.repartitionByRange("score")
        .withColumn("slice", F.spark_partition_id())
        .withColumn(
            "wins", F.col("positives") * (cumulative_negatives - F.col("negatives") / 2)
        )
        .groupBy("slice")
        .sum("wins", "positives", "negatives")
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, partition_pairs, positives, negatives in sorted(partition_totals.collect()):
        concordant_pairs += partition_pairs + positives * total_negatives
        total_positives += positives
        total_negatives += negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def _assemble_training_data(
    train_df: DataFrame, features: list[Column], label: Column
) -> DataFrame:
    feature_array = F.array(*(feature.cast("double") for feature in features))
    return train_df.select(
        array_to_vector(feature_array).alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_predictor(model, features: list[Column]) -> Column:
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * feature for weight, feature in zip(weights, features)),
        model.intercept,
    )
