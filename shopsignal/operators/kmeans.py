"""Deterministic k-means clustering with MLlib."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, from_json, lit, struct, to_json

from shopsignal.functions.vectors import distance, vector_mean
from shopsignal.schemas import make_struct
from shopsignal.session import materialize

_POINTS_PER_TASK = 5_000
_MAX_TASKS = 4_096
# Fitting stops when no centroid moves further than this. Suitable for vectors of roughly unit length.
_CONVERGENCE_TOLERANCE = 2e-3
_SEED = 7


class Clustering(NamedTuple):
    """K-means result. ``members`` adds ``cluster``, ``centre``, ``cluster_size`` and ``distance`` to the input rows."""

    members: DataFrame
    centres: DataFrame


def to_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column. ``indices`` must be ascending.

    A JSON round trip is the only way to construct the vector without leaving the JVM.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items()))
    return from_json(
        to_json(struct(vector.alias("vector"))), make_struct(vector=VectorUDT())
    )["vector"]


def assign_clusters(
    points: DataFrame, key: str, k: int, max_iter: int, init_mode: str = "k-means||"
) -> DataFrame:
    """Fit at most ``k`` centroids to all rows and replace the ``features`` column with the assigned ``cluster``."""
    num_partitions = (
        min(math.ceil(points.count() / _POINTS_PER_TASK), _MAX_TASKS) if k > 1 else 0
    )
    if num_partitions == 0:
        return points.withColumn("cluster", lit(0)).drop("features")
    # Initialization samples per partition, so partition and sort by key to make it depend only on the data.
    training_df = points.repartition(num_partitions, key).sortWithinPartitions(key)
    # The block solver, which MLlib would pick for dense vectors, fails with fewer distinct points than k.
    estimator = KMeans(
        k=k,
        maxIter=max_iter,
        tol=_CONVERGENCE_TOLERANCE,
        initMode=init_mode,
        seed=_SEED,
        solver="row",
    )
    return (
        estimator.setPredictionCol("cluster")
        .fit(training_df)
        .transform(points)
        .drop("features")
    )


def cluster(points: DataFrame, key: str, k: int, max_iter: int = 100) -> Clustering:
    """Group rows into at most ``k`` clusters by running k-means on ``vector``. ``key`` must be unique."""
    points = materialize(points)
    assigned = assign_clusters(
        points.withColumn("features", array_to_vector("vector")), key, k, max_iter
    )
    (dimension,) = points.select(F.size("vector")).first() or [1]
    centroid = vector_mean("vector", dimension).alias("centre")
    centroids = materialize(
        assigned.groupBy("cluster").agg(centroid, count("*").alias("cluster_size"))
    )
    # Safe to broadcast: ``centroids`` has at most k rows.
    members = assigned.join(broadcast(centroids), "cluster")
    return Clustering(
        members.withColumn("distance", distance(col("vector"), col("centre"))),
        centroids,
    )
