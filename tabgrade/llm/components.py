"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a, b``); nodes that hang together share the smallest.

    Each turn a node takes the least root among its neighbours and then that
    root's own root, so distances halve.  Every turn's result is written, since the
    next turn reads it several times.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")).distinct()
    both = staged(both, "neighbours")
    roots = staged(both.groupBy("node").agg(F.least(F.min("node"), F.min("other")).alias("root")), "roots")
    while True:
        heard = (both.join(roots.withColumnsRenamed({"node": "other", "root": "heard"}), "other")
                 .groupBy("node").agg(F.min("heard").alias("heard")))
        nearer = roots.join(heard, "node").select("node", "root", F.least("root", "heard").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        after = staged(nearer.join(above, "next").select("node", F.least("next", "above").alias("root"),
                                                          (F.least("next", "above") < F.col("root")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
