"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washboard.llm.storage import stored


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by an equivalent set with at most one link per node.

    Returns (node, root) for every node that isn't the smallest of its group.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[x] != root[y]
        x, y = x[open_], y[open_]
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def connected_components(links: DataFrame) -> DataFrame:
    """The group of every linked node.

    ``links`` has two columns of one type, one row per link.  Returns (node, root),
    where root is the smallest node of the group; the root itself and nodes without
    links aren't listed.  Null ends and links from a node to itself are ignored.

    Each pass links every node's neighbours to the smallest of them: first those
    above the node, then those below it.  Groups become stars within a number of
    passes that grows with the logarithm of their size.  A node with very many
    neighbours is met only in sums and joins, which Spark can split.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "links")
    state = _summary(edges)
    while state[0]:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        edges = (both.join(low, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        low = edges.groupBy("node").agg(F.min("root").alias("low"))
        edges = stored(edges.join(low, "node").where("root > low").select("root", "low")
                       .union(low).toDF("node", "root").distinct(), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    return edges


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
