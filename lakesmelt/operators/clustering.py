"""Deterministic k-means.

MLlib's k-means is initialised from random rows, so its clusters depend on how the input is partitioned. This
version initialises from equal-sized buckets in a given sort order. Each iteration can only improve on that split.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.columns import any_of, quote_identifier
from lakesmelt.operators.sequencing import with_position
from lakesmelt.sources.literals import literal_rows


@dataclass(frozen=True)
class Clusters:
    """Centroids in the original units of ``features``. Each feature is weighted by its inverse standard deviation."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]

    def nearest(self) -> Column:
        """Return a struct of the squared ``distance`` to a row's nearest centroid and its ``cluster`` ID."""
        candidates = []
        for cluster_id, centroid in enumerate(self.centres):
            terms = zip(self.features, centroid, self.weights, strict=True)
            deltas = [
                f"(({quote_identifier(name)} - double('{value}')) * double('{weight}'))"
                for name, value, weight in terms
            ]
            squared_distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
            candidates.append(f"struct({squared_distance}, {cluster_id})")
        return F.array_min(
            F.array(*map(F.expr, candidates)).cast(
                "array<struct<distance: double, cluster: int>>"
            )
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its centroid and a ``<feature>_weight`` column per feature."""
        columns = [*self.features, *[f"{name}_weight" for name in self.features]]
        schema = ", ".join(["cluster int", *[f"{name} double" for name in columns]])
        return literal_rows(
            spark,
            [
                (cluster_id, *centroid, *self.weights)
                for cluster_id, centroid in enumerate(self.centres)
            ],
            schema,
        )


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    start_order: Sequence[str],
    min_stable_fraction: float = 0.98,
    max_steps: int = 1000,
) -> Clusters:
    """Fit ``num_clusters`` clusters, capped at the number of distinct rows.

    Converges once ``min_stable_fraction`` of the rows are nearest to their own cluster's mean, and raises if that
    takes more than ``max_steps`` iterations. Each iteration aggregates ``df``, which should be stored or materialised.
    """
    row_count, *stddevs = df.agg(
        F.count("*"), *[_stddev_or_null(name) for name in features]
    ).first()
    weights = tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)
    buckets = with_position(df, start_order).groupBy(
        _ntile_bucket(row_count, num_clusters).alias("cluster")
    )
    initial_means = sorted(buckets.agg(_mean_vector(features)).collect())

    previous = None
    current = Clusters(
        tuple(features), weights, tuple(tuple(row.mean) for row in initial_means)
    )
    previous_is_complete = False
    for _ in range(max_steps):
        cluster_stats = _collect_cluster_stats(df, current, previous or current)
        if (
            previous_is_complete
            and sum(row.stayed for row in cluster_stats)
            >= min_stable_fraction * row_count
        ):
            return previous
        centroids = [tuple(row.mean) for row in cluster_stats]
        # Reseed an empty cluster with the row that is farthest from its assigned centroid.
        splittable = [row for row in cluster_stats if row.varied]
        previous_is_complete = len(centroids) == num_clusters or not splittable
        if not previous_is_complete:
            centroids.append(
                tuple(max(splittable, key=lambda row: row.radius).farthest)
            )
        previous = current
        current = replace(current, centres=tuple(centroids))
    raise RuntimeError(f"The clusters have not settled after {max_steps} steps")


def _stddev_or_null(feature: str) -> Column:
    """Return the standard deviation, or null if it is only floating-point noise that scaling would amplify."""
    return F.when(
        F.stddev_pop(feature) > 1e-12 * F.max(F.abs(feature)), F.stddev_pop(feature)
    )


def _mean_vector(features: Sequence[str]) -> Column:
    return F.array(*[F.avg(name) for name in features]).alias("mean")


def _ntile_bucket(row_count: int, num_buckets: int) -> Column:
    """Map ``position`` to one of ``num_buckets`` buckets of near-equal size, with the larger buckets first."""
    bucket_size, remainder = divmod(row_count, num_buckets)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets + 1)
    ]
    return sum((F.col("position") > bound).cast("int") for bound in upper_bounds)


def _collect_cluster_stats(
    df: DataFrame, current: Clusters, previous: Clusters
) -> list[Row]:
    features = current.features
    assignments = df.select(
        *features, current.nearest().alias("now"), previous.nearest().alias("before")
    )
    cluster_stats = assignments.groupBy("now.cluster").agg(
        _mean_vector(features),
        F.count_if(F.col("now.cluster") == F.col("before.cluster")).alias("stayed"),
        any_of(
            F.min(name) < F.max(name) for name in compress(features, current.weights)
        ).alias("varied"),
        F.max("now.distance").alias("radius"),
        F.array(*[F.max_by(name, "now.distance") for name in features]).alias(
            "farthest"
        ),
    )
    return sorted(cluster_stats.collect())
