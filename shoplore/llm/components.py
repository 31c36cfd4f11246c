"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoplore.llm.frames import Store


def connected_components(
    edge_list: DataFrame, checkpoint: Store, *, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return (`node`, `root`) for each non-root node of a two-column edge list. A root is its component's lowest node.

    Each iteration first contracts subgraphs of about `links_per_task` edges locally. If the result is not yet a set of
    stars, a small-star and a large-star step follow (Kiveris et al., "Connected components in MapReduce and beyond",
    2014). Each step is a min aggregation and a join, so high-degree nodes are split like any other skewed key.
    """
    edges = checkpoint(edge_list.toDF("node", "root"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.concatenate(buffer))

    while True:
        edges = checkpoint(
            edges.coalesce(num_partitions).mapInArrow(contract, "node long, root long"),
            shuffled=False,
        )
        roots_by_node = edges.union(edges.select("root", "root")).groupBy("node")
        if (
            roots_by_node.agg(expr("min(root) < max(root) AS undecided"))
            .filter("undecided")
            .isEmpty()
        ):
            return checkpoint(edges.distinct())
        min_roots = checkpoint(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        root_edges = (
            edges.join(min_roots, "node")
            .filter("root != lowest")
            .select("root", "lowest")
        )
        edges = checkpoint(min_roots.union(root_edges).toDF("node", "root").distinct())
        min_roots = checkpoint(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        )
        large_star_edges = edges.join(min_roots, "root", "left").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        edges = checkpoint(large_star_edges.distinct())


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
