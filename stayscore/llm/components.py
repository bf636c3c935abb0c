"""Connected components, computed locally within a task or distributed over a DataFrame of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from stayscore.session import materialize

LINK_SCHEMA = "node long, parent long"


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one link per non-root node, pointing to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def link_table(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Build a task's link table for ``connected_components``, reducing a clique of n nodes to n - 1 rows."""
    return pa.table(list(spanning_links(left, right)), names=["node", "parent"])


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked non-root ``node`` with its ``root``, the smallest node in its component.

    Each iteration relinks every node, and its other parents, to the parent of its smallest parent, until all
    components are stars (Kiveris et al., 2014). Path lengths halve per iteration. Adjacency lists are never
    collected: minima are aggregated map-side, and the joins have plain inputs so that Spark can split the
    skewed partition of a high-degree node. Every iteration ends with a reliable checkpoint.
    """
    link_cols = ("node", "parent")
    oriented = links.select(
        greatest(*link_cols).alias("node"), least(*link_cols).alias("parent")
    )
    links = materialize(oriented.filter("node > parent"))
    converged = links.isEmpty()
    while not converged:
        min_parents = materialize(
            links.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents = min_parents.select(
            col("node").alias("lowest"), col("lowest").alias("above")
        )
        node = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        changed = (col("parent") != col("lowest")) | col("above").isNotNull()
        joined = links.join(min_parents, "node").join(grandparents, "lowest", "left")
        links = joined.select(
            node.alias("node"),
            coalesce("above", "lowest").alias("parent"),
            changed.alias("moved"),
        )
        links = materialize(
            links.groupBy(*link_cols).agg(bool_or("moved").alias("moved"))
        )
        converged = links.filter("moved").isEmpty()
    return links.select("node", col("parent").alias("root"))
