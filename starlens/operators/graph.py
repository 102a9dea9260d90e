"""Connected components of nodes that share groups.

Two nodes are linked when they belong to the same group (for winners: the
same film in the same ceremony). Linking every pair inside a group would be
quadratic in the group size, so the graph is kept bipartite instead: nodes
and groups, one edge per membership. Each round finds the lowest node of every
group, lets each node follow the lowest one it meets to the end of the chain, and
then writes that node in its place. Groups that hold a single node after that are
done and leave, so later rounds only work on what is not yet joined.

One component may hold nearly all nodes. So each distinct label is looked up
once, and only then joined back to the nodes. Both sides of that join are pinned
tables, which lets adaptive execution split the rows of a hot label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import pin


def connected_components(memberships: DataFrame, node: str, group: Sequence[str],
                         component: str = "component", size: str | None = "size") -> DataFrame:
    """(node, component[, size]) where component is the smallest node id reachable through shared groups."""
    group = list(group)
    m = pin(memberships.select(node, *group).where(F.col(node).isNotNull()).dropDuplicates([node, *group]))
    labels = pin(m.select(node).distinct().withColumn("_label", F.col(node)))
    while True:
        lowest = m.groupBy(*group).agg(F.min(node).alias("_low"), F.max(node).alias("_high")).where("_low < _high").drop("_high")
        m = pin(m.join(lowest, group))
        if m.isEmpty():
            break
        moved = _followed(pin(m.groupBy(node).agg(F.min("_low").alias("_label")).where(F.col("_label") < F.col(node))), node)
        moved = moved.select(F.col(node).alias("_from"), F.col("_label").alias("_to"))
        m = m.join(moved, F.col(node) == F.col("_from"), "left").select(F.coalesce("_to", node).alias(node), *group).distinct()
        labels = pin(labels.join(moved, F.col("_label") == F.col("_from"), "left").select(node, F.coalesce("_to", "_label").alias("_label")))
    out = labels.withColumnRenamed("_label", component)
    if size:
        sizes = pin(out.groupBy(component).agg(F.count("*").alias(size)))
        return out.join(sizes, component).select(node, component, size)
    return out.select(node, component)


def _followed(labels: DataFrame, node: str) -> DataFrame:
    """Labels followed to the last node of their chain; each round doubles the way that is covered."""
    while True:
        parents = labels.select(F.col(node).alias("_p"), F.col("_label").alias("_next"))
        moved = pin(labels.select("_label").distinct().join(parents, F.col("_label") == F.col("_p")).select("_label", "_next"))
        if moved.isEmpty():
            return labels
        labels = pin(labels.join(moved, "_label", "left").select(node, F.coalesce("_next", "_label").alias("_label")))
