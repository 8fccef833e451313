"""Connected components of an edge list, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(src, dst)``.

    A component is named by its smallest vertex id.  Each round propagates
    the minimum label across every edge, then jumps each label to its own
    label's label, which halves chain lengths; lineage is cut every round in
    the shared checkpoint folder, so rounds stay cheap and survive executor
    loss.  Rounds go on until no label changes.  A label that gets smaller
    never grows again, so they end.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    both = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(
        both.groupBy(F.col("src").alias("id")).agg(F.least(F.col("src"), F.min("dst")).alias("component"))
    )
    while True:
        spread = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "component"
        )
        proposed = labels.unionByName(spread).groupBy("id").agg(F.min("component").alias("component"))
        parent = labels.select(F.col("id").alias("component"), F.col("component").alias("__grand"))
        jumped = proposed.join(parent, "component", "left").select(
            "id", F.least("component", F.coalesce("__grand", "component")).alias("component")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("component", "__old"), "id")
            .where(F.col("component") != F.col("__old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
