"""Find the highest-scoring root-to-leaf paths in reply trees using iterative self-joins (pointer jumping).

Messages have the columns ``tree_id``, ``message_id``, ``parent_id`` and ``score``. Each self-join doubles
the distance to a message's known ancestor, so a depth of 1,000 takes ten joins. Only ids and sums are joined,
and trees are never grouped into a single task. A message with many replies is just a skewed key in ordinary
joins of materialized tables, which adaptive query execution (AQE) splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    nanvl,
    row_number,
    shiftright,
    struct,
    when,
)

from tickloom.session import materialize


def node_key(id_column: str = "message_id") -> Column:
    """Build a composite join key from the tree and message ids. The struct makes tree id comparison null-safe."""
    return struct(col("tree_id").alias("tree"), col(id_column).alias("id"))


def _union_rooted_nodes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("ancestor IS NULL")


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build jump tables. Level j has (node, ancestor, length, score) for messages not resolved to a root earlier.

    ``ancestor`` is 2**j steps up, or null if that is past the root. Length and score are summed over the path below it.
    """
    parent = when(col("parent_id").isNotNull(), node_key("parent_id"))
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    edges = (
        messages.filter("message_id IS NOT NULL")
        .select(
            node_key().alias("node"), parent.alias("ancestor"), score.alias("score")
        )
        .groupBy("node")
        .agg(
            F.min("ancestor").alias("ancestor"),
            expr("1L AS length"),
            F.max("score").alias("score"),
        )
    )
    levels = [materialize(edges, "ancestors")]
    prev_count = None
    # Each join resolves at least one node while any can reach a root. If the count stalls, the rest lead into cycles.
    while (
        unresolved_count := levels[-1].filter("ancestor IS NOT NULL").count()
    ) not in (0, prev_count):
        unresolved = levels[-1].filter("ancestor IS NOT NULL")
        ancestors = (
            _union_rooted_nodes(levels)
            .union(unresolved)
            .selectExpr("node AS ancestor", "struct(ancestor, length, score) AS up")
        )
        next_level = unresolved.join(ancestors, "ancestor", "left").selectExpr(
            "node",
            "up.ancestor",
            "length + nvl(up.length, 0) AS length",
            "score + nvl(up.score, 0) AS score",
        )
        levels.append(materialize(next_level, "ancestors"))
        prev_count = unresolved_count
    return levels


def best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return (node, branch, leaf_id, score, position) for every message on each tree's top `max_branches` paths.

    Root-to-leaf paths are ranked by total message score, starting at ``branch`` 1. Null and NaN scores count
    as 0. Ties go to the longer path, then to the smaller leaf id. ``position`` is 0 at the root.

    A message with a null or missing parent is a root, and a tree may have several. Messages with a null id or a
    cycle among their ancestors are excluded. Null is a valid tree id. Rows are deduplicated by tree and message id,
    keeping the minimum parent and the maximum score. Empty input produces empty output.
    """
    levels = _build_ancestor_levels(messages)
    parents = levels[0].selectExpr("ancestor AS node", "true AS answered").distinct()
    # Avoid an anti join: Spark would push it into the union and sort all parents once per level.
    leaves = (
        _union_rooted_nodes(levels)
        .join(parents, "node", "left")
        .filter("answered IS NULL")
    )
    # Spark also applies the rank limit before the shuffle, so a wide tree shuffles only a few leaves per task.
    rank_window = Window.partitionBy("node.tree").orderBy(
        desc("score"), desc("length"), "node.id"
    )
    top_leaves = leaves.withColumn("branch", row_number().over(rank_window)).filter(
        col("branch") <= max_branches
    )
    path_ends = top_leaves.selectExpr(
        "node", "length - 1 AS position", "branch", "node.id AS leaf_id", "score"
    )
    path_ends = materialize(path_ends, "leaves")
    # Reconstruct the paths from the longest jump to the shortest, adding the ancestor of every node found so far.
    # Each leaf is added at the level of the longest jump that fits within its path.
    paths = path_ends.filter(lit(False))
    for level, jump_table in reversed(list(enumerate(levels[:-1]))):
        stack_expr = f"stack(2, node, position, ancestor, position - {2**level}L) AS (node, position)"
        path_nodes = paths.union(path_ends.filter(shiftright("position", level) == 1))
        with_ancestors = path_nodes.join(
            jump_table.select("node", "ancestor").filter("ancestor IS NOT NULL"),
            "node",
            "left",
        )
        paths = with_ancestors.selectExpr(
            stack_expr, "branch", "leaf_id", "score"
        ).filter("position >= 0")
    return paths.union(path_ends.filter("position = 0")).select(
        "node", "branch", "leaf_id", "score", "position"
    )
