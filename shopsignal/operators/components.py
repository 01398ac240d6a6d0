"""Connected components of a graph given as an edge table.

Large-star and small-star steps (Kiveris et al., 2014) reshape the graph until each component is a star
around its minimum node id. The number of iterations is logarithmic in the length of the longest path. Each
step is an aggregation and a join, so no task collects all neighbours of a high-degree node. Between
iterations, each task also contracts the edges in its own partition, which eliminates most edges early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shopsignal.operators.arrays import to_numpy
from shopsignal.operators.joins import lookup_join
from shopsignal.session import materialize

_EDGES_PER_MERGE = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges ``(left[i], right[i])`` and return the updated roots.

    ``roots`` maps each node index to its root, the minimum index in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    left, right = (
        to_numpy(pc.index_in(endpoints, nodes)) for endpoints in edges.columns
    )
    roots = merge_roots(np.arange(len(nodes)), left, right)
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _merge_buffered_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_MERGE:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(buffer)


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_merge_buffered_edges, edges.schema.toNullable()).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", coalesce("lower", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return lookup_join(edges, min_neighbours, "node").select(
        relinked_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select("node", lit(1).alias("is_leaf")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column edge table.

    The root is the minimum node id in each component.
    """
    edges = _contract_edges_locally(edges.toDF("node", "root").filter("node <> root"))
    while not _is_star_forest(edges):
        edges = _contract_edges_locally(_small_star(_large_star(edges)))
    return edges


def label_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` (the component's minimum id) and ``group_size`` to a single column of distinct node ids."""
    (key,) = nodes.columns
    roots = connected_components(edges).toDF(key, "group_id")
    sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    labelled = nodes.join(roots, key, "left").withColumn(
        "group_id", coalesce("group_id", key)
    )
    return lookup_join(labelled, sizes, "group_id").select(
        key, "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
