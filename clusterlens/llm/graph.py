"""Connected components of large graphs given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Every round takes the least name among the neighbours and then the name of
    the node so named, so long chains shrink fast. Ends when no name changes.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    names = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = materialize(
            names.join(near, names["node"] == near["a"]).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old")), "components"
        )
        if lower.where("component <> old").isEmpty():
            return lower.drop("old")
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        names = materialize(lower.join(jump, "component").select("node", F.col("next").alias("component")), "components")
