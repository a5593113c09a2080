"""Cluster developers by activity volume and type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import CREATE, FORK, PUSH, STAR, has_actor, is_type
from forgelens.functions.times import event_day
from forgelens.scratch import materialize


def developer_segments(
    events: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each known actor's activity counts and k-means ``segment``.

    Counts are transformed to ln(1 + count) so that a few bots do not dominate the clusters.
    Segments are numbered from least to most active.
    """
    event_conditions = {
        "push_count": is_type(PUSH),
        "create_count": is_type(CREATE),
        "look_count": is_type(STAR, FORK),
        "other_count": ~is_type(PUSH, CREATE, STAR, FORK),
    }
    actors = materialize(
        events.filter(has_actor())
        .groupBy("actor_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in event_conditions.items()
            ),
            F.count_distinct(event_day()).alias("active_days"),
        )
    )
    features = [F.log1p(name) for name in (*event_conditions, "active_days")]
    # Most feature vectors are duplicates, so fit on the distinct ones, weighted by actor count.
    weighted_points = actors.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("actors")
    )
    if actors.isEmpty():
        return actors.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments,
        weightCol="actors",
        maxIter=100,
        tol=0.01,
        solver="row",
        seed=seed,
    )
    model = kmeans.fit(weighted_points.withColumn("features", array_to_vector("point")))
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    return actors.withColumn("segment", _nearest_centroid(features, centroids))


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
