"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.operators.checks import materialize_table


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the neighbours of every vertex to the smallest of them or itself: first larger ones, then smaller ones.

    Smallest neighbours are found by aggregation and joined back, so a vertex
    with very many neighbours is never gathered in one place.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    larger = materialize_table(larger, "components_large")
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return materialize_table(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(),
                             "components_small")


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of ``edges`` (a, b): the smallest vertex that it is connected to.

    Edges may repeat and have any direction; loops are ignored. An empty
    table gives an empty result.
    """
    edges = materialize_table(edges.select("a", "b").filter("a <> b"), "components_edges")
    before = None
    while True:
        edges = _to_smallest(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(roots)
        before = state


def smallest_linked(vertex: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every position of ``vertex`` that of the smallest vertex that pairs (a, b) of positions lead to.

    For the few thousand vertices that one task compares.
    """
    by_size = np.argsort(vertex, kind="stable")
    place = np.empty_like(by_size)
    place[by_size] = np.arange(len(vertex))
    a, b, root = place[a], place[b], np.arange(len(vertex))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return by_size[root[place]]
