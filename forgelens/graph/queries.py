"""Graph queries over the event table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.graph import (
    communities,
    components,
    core,
    distance,
    influence,
    overlap,
    similarity,
)
from forgelens.sources.tables import stored_events


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of repositories linked by shared members."""
    return components.collaboration_components(stored_events(spark, data_dir))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's PageRank in the full activity graph."""
    return influence.repo_influence_rank(stored_events(spark, data_dir))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the densely connected core of the developer-repository graph."""
    return core.collaboration_core(stored_events(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's distance from the repository with the most members."""
    return distance.collaboration_distance(stored_events(spark, data_dir))


def developer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of developers who mostly push to the same repositories."""
    return communities.developer_communities(stored_events(spark, data_dir))


def shared_member_repo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of large repositories with overlapping members."""
    return overlap.shared_member_repo_pairs(stored_events(spark, data_dir))


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs whose actor sets have high Jaccard similarity."""
    return similarity.similar_repos(stored_events(spark, data_dir))
