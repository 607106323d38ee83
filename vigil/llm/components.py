"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (a, b).

    In each round a node takes the smallest label among its neighbours and itself, then that
    label's own label, so long chains shorten by half or more. Labels are written to the shared
    folder after every round; nothing but the number of changes reaches the driver. Links may
    repeat, point either way or to the node itself.
    """
    edges = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                    "labels")
    while True:
        of = labels.select(F.col("node").alias("b"), F.col("component").alias("theirs"))
        near = (edges.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("theirs").alias("near"))
                .join(labels, "node").select("node", "component", F.least("near", "component").alias("via")))
        up = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        labels = stored(near.join(up, "via").select(
            "node", F.col("further").alias("component"), (F.col("further") != F.col("component")).alias("changed")),
            "labels")
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")
