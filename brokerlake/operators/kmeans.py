"""K-means clustering initialized from existing cluster assignments.

MLlib's k-means initialization depends on how the rows are partitioned. Initializing from existing
assignments makes the result deterministic and never worse than the initial clustering.
"""

from collections.abc import Sequence
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    sqrt,
    struct,
)

Centroids = dict[int, tuple[float, ...]]


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_label: Column,
    num_clusters: int,
    tolerance: float = 1e-3,
    give_up_after: int = 1000,
) -> DataFrame:
    """Run k-means and add each point's zero-based ``cluster`` and its ``distance`` to the centroid.

    ``initial_label`` assigns each point one of at most ``num_clusters`` integer labels. Any remaining
    centroids are seeded with the points farthest from the existing ones. Feature values must be between
    -1000 and 1000. ``points`` is scanned once per iteration, and only the centroids are collected.
    Converges when every centroid moves less than ``tolerance``, and raises ``RuntimeError`` if that
    takes more than ``give_up_after`` iterations.
    """
    centroids = _compute_centroids(points, feature_cols, initial_label)
    if not centroids:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    while len(centroids) < num_clusters:
        seed_candidate = struct(
            _nearest_centroid(feature_cols, centroids)["squared"], *feature_cols
        )
        centroids[max(centroids) + 1] = tuple(
            points.agg(F.max(seed_candidate)).first()[0][1:]
        )

    means = _compute_centroids(
        points, feature_cols, _nearest_centroid(feature_cols, centroids)["label"]
    )
    for _ in range(give_up_after):
        if all(
            dist(mean, centroids[label]) < tolerance for label, mean in means.items()
        ):
            break
        centroids, means = means, _compute_centroids(
            points, feature_cols, _nearest_centroid(feature_cols, means)["label"]
        )
    else:
        raise RuntimeError(f"The centres still move after {give_up_after} iterations.")

    labelled = points.withColumn(
        "_label", _nearest_centroid(feature_cols, centroids)["label"]
    )
    cluster_id = (array_position(lit(list(means)), col("_label")) - 1).cast("int")
    squared_distances = array(
        *(expr(_squared_distance(feature_cols, mean)) for mean in means.values())
    )
    clustered = labelled.select(*points.columns, cluster_id.alias("cluster"))
    return clustered.withColumn(
        "distance", sqrt(get(squared_distances, col("cluster")))
    )


def _compute_centroids(
    points: DataFrame, feature_cols: Sequence[str], label: Column
) -> Centroids:
    """Compute the centroid of each label, using decimal sums so the result is independent of row order."""
    sums = (F.sum(col(name).cast("decimal(18,15)")) for name in feature_cols)
    rows = points.groupBy(label.cast("int")).agg(count("*"), *sums).collect()
    return {
        key: tuple(float(total / size) for total in totals)
        for key, size, *totals in sorted(rows)
    }


def _squared_distance(feature_cols: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - ({value!r}D), 2)" for name, value in zip(feature_cols, centroid)
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    candidates = (
        f"struct({_squared_distance(feature_cols, centroid)} AS squared, {label} AS label)"
        for label, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")
