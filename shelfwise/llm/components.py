"""Connected components of a graph held as tables, with no node's links gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after joining the components that ``links`` connect.

    ``labels`` holds one row per node (node, root) and ``links`` pairs (a, b)
    of nodes.  Every root hooks onto the smallest root it is linked to, and
    chains of hooks are followed to their end; at least half of the linked
    roots disappear in each pass.  The root of a component is its smallest
    former root.
    """
    while True:
        first = labels.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        second = labels.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        across = links.join(first, "a").join(second, "b").where("root_a <> root_b")
        hooks = stored(across.groupBy(F.greatest("root_a", "root_b").alias("root"))
                       .agg(F.min(F.least("root_a", "root_b")).alias("onto")), "hooks")
        if hooks.isEmpty():
            return labels
        while True:
            further = hooks.select(F.col("root").alias("onto"), F.col("onto").alias("end"))
            jumped = stored(hooks.join(further, "onto", "left")
                            .select("root", F.coalesce("end", "onto").alias("onto"), F.col("end").isNotNull().alias("moved")), "hooks")
            hooks = jumped.select("root", "onto")
            if jumped.where("moved").isEmpty():
                break
        labels = stored(labels.join(hooks, "root", "left")
                        .select("node", F.coalesce("onto", "root").alias("root")), "labels")
