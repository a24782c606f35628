"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter,
and no step collects a node's adjacency list. Between iterations, each task also collapses its
local edges, so sparse graphs converge almost immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.storage.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for each linked node, except each component's smallest node.

    The smallest node serves as the component ID.
    """
    edges = df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges = materialize(
            _collapse_locally(edges.filter("node != parent").distinct()), "stars"
        )
        if _is_forest_of_stars(edges):
            return edges.distinct().withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _get_min_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    joined = join_group_summary(
        edges, _get_min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach the node's other parents to it."""
    joined = join_group_summary(edges, _get_min_parents(edges, "node"), ["node"])
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether, for every node, all incident edges have the same parent."""
    endpoints = edges.selectExpr("explode(array(node, parent)) AS member", "parent")
    node_status = endpoints.groupBy("member").agg(
        (F.min("parent") != F.max("parent")).alias("undecided")
    )
    return node_status.filter("undecided").isEmpty()


def _collapse_locally(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with star graphs that preserve its connectivity."""

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, endpoints = np.unique(
                [c.to_numpy() for c in batch.columns], return_inverse=True
            )
            src, dst = endpoints.reshape(2, -1)
            root = np.arange(len(ids))
            while (root[src] != root[dst]).any():
                low, high = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = ids != ids[root]
            yield pa.record_batch({"node": ids[is_leaf], "parent": ids[root][is_leaf]})

    return edges.mapInArrow(collapse_batches, edges.schema)
