"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each edge points from a ``node`` to a smaller ``root``. Both sides of every join are materialized so that
adaptive query execution can split the skewed partitions of high-degree nodes across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.session import materialize


def _min_roots(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root (``least``) and whether it has multiple roots (``forks``)."""
    aggregates = [F.min("root").alias("least"), expr("min(root) <> max(root) AS forks")]
    return materialize(edges.groupBy("node").agg(*aggregates), "least-roots")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its root's minimum root, if any, and flag the updated edges as ``moved``."""
    joined = edges.join(
        _min_roots(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return materialize(
        joined.selectExpr(
            "node", "nvl(least, root) AS root", "least IS NOT NULL AS moved"
        ),
        "edges",
    )


def _small_star(edges: DataFrame, min_roots: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to its minimum root."""
    relinked = edges.join(min_roots, "node").selectExpr(
        "explode(array(node, root)) AS node", "least AS root"
    )
    return materialize(relinked.filter("node <> root").distinct(), "edges")


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list; a root is its component's minimum.

    The iteration count grows with the logarithm of a component's size rather than with its diameter.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = materialize(edges, "edges")
    while True:
        edges = _large_star(edges)
        min_roots = _min_roots(edges)
        if (
            edges.filter("moved")
            .select("node")
            .union(min_roots.filter("forks").select("node"))
            .isEmpty()
        ):
            return min_roots.selectExpr("node", "least AS root")
        edges = _small_star(edges, min_roots)
