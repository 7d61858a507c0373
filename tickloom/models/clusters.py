"""K-means clustering of symbols by tick count, volume and price movement."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
    var_pop,
)

from tickloom.operators.measures import log_volume
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.operators.ticks import tradable
from tickloom.session import materialize

FEATURES = ("activity", "liquidity", "movement")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)


def symbol_features(ticks: DataFrame) -> DataFrame:
    """Compute `FEATURES` per symbol: log tick count, log mean volume and mean absolute open-to-close log return."""
    return (
        tradable(ticks)
        .groupBy("symbol")
        .agg(
            expr("ln(count(*)) AS activity"),
            log_volume(avg("volume")).alias("liquidity"),
            expr("avg(abs(ln(close_price / open_price))) AS movement"),
        )
    )


def _nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    """Return a struct of the squared distance to the nearest centroid and that centroid's cluster ID."""

    def squared_distance_sql(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(_SCALED_FEATURES, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {cluster_id} AS number)"
        for cluster_id, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _init_centroids(
    points: DataFrame, num_points: int, num_clusters: int
) -> dict[int, np.ndarray]:
    """Split the points into quantile buckets by each feature and return the centroids of the lowest-inertia split."""
    bucket_size, remainder = divmod(num_points, num_clusters)
    exploded = points.withColumn("feature", explode(lit(list(range(len(FEATURES))))))
    order_by = [get(array(*FEATURES), "feature"), col("symbol")]
    # As with ntile, the first `remainder` buckets get one extra point each.
    bucket_sql = f"greatest((position - 1) DIV {bucket_size + 1}, (position - 1 - {remainder}) DIV {max(bucket_size, 1)})"
    buckets = (
        with_running_aggregates(
            exploded, ["feature"], order_by, position=RunningAggregate(F.sum, lit(1))
        )
        .groupBy("feature", expr(bucket_sql).alias("number"))
        .agg(
            array(*map(avg, _SCALED_FEATURES)).alias("centre"),
            (count("*") * sum(map(var_pop, _SCALED_FEATURES))).alias("scatter"),
        )
        .collect()
    )
    best_feature = min(
        range(len(FEATURES)),
        key=lambda feature: sum(
            row.scatter for row in buckets if row.feature == feature
        ),
    )
    return {
        row.number: np.array(row.centre)
        for row in buckets
        if row.feature == best_feature
    }


def cluster_symbols(
    features: DataFrame,
    num_clusters: int = 5,
    tolerance: float = 0.01,
    max_iterations: int = 300,
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the standardized features.

    Iteration stops once the fraction of reassigned points is at most `tolerance`. Centroids are initialized
    from the best single-feature split, so the result is never worse than that split. Spark's own k-means
    does not accept initial centroids and cannot guarantee this.
    """
    features = materialize(features, "symbol-features")
    num_points, *stddevs = features.agg(count("*"), *map(stddev_pop, FEATURES)).first()
    if num_points == 0:
        return features.withColumn("cluster_id", lit(0))
    scales = [1 / stddev if stddev > 1e-14 else 0.0 for stddev in stddevs]
    points = features.withColumns(
        {f"scaled_{name}": col(name) * scale for name, scale in zip(FEATURES, scales)}
    )
    prev_centroids = None
    centroids = _init_centroids(points, num_points, num_clusters)
    for _ in range(max_iterations):
        is_reassigned = (
            col("nearest.number") != _nearest_centroid(prev_centroids)["number"]
            if prev_centroids
            else lit(True)
        )
        cluster_stats = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.number")
            .agg(
                array(*map(avg, _SCALED_FEATURES)).alias("centre"),
                count_if(is_reassigned).alias("moved"),
                F.max(
                    struct("nearest.distance", array(*_SCALED_FEATURES).alias("point"))
                ).alias("farthest"),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= tolerance * num_points:
            return points.select(
                *features.columns,
                _nearest_centroid(prev_centroids)["number"].alias("cluster_id"),
            )
        prev_centroids = centroids
        centroids = {row.number: np.array(row.centre) for row in cluster_stats}
        # Reinitialize an empty cluster at the point farthest from its assigned centroid.
        farthest = max(row.farthest for row in cluster_stats)
        if len(centroids) < num_clusters and farthest.distance > 1e-20:
            centroids[min(set(range(num_clusters)) - set(centroids))] = np.array(
                farthest.point
            )
            prev_centroids = None
    raise RuntimeError(f"the clusters did not settle in {max_iterations} steps")
