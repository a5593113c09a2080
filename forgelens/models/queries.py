"""Fit and apply the models on the tables in a data directory, logging evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.models import anomalies, bots, churn, forecast, recommendations, segments
from forgelens.sources.tables import actor_labels, stored_events


def bot_actor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's probability of being a bot."""
    return bots.score_bots(
        stored_events(spark, data_dir), actor_labels(spark, data_dir)
    ).rows


def dashboard_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series with separate counts for people and bots."""
    scores = bot_actor_classifier(spark, data_dir)
    return bots.dashboard_without_bots(stored_events(spark, data_dir), scores)


def actor_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active developer's churn score and actual outcome."""
    return churn.predict_churn(stored_events(spark, data_dir)).rows


def repo_push_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual push counts for each active repository."""
    return forecast.forecast_pushes(stored_events(spark, data_dir)).rows


def developer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster developers into six segments by activity volume and type."""
    return segments.developer_segments(stored_events(spark, data_dir))


def repo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repository recommendations for each developer."""
    return recommendations.recommend_repos(stored_events(spark, data_dir)).rows


def unusual_actor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked anomalous developer-days with the reason each was flagged."""
    return anomalies.unusual_actor_days(stored_events(spark, data_dir))
