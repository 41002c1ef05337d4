"""Connected components of a link table, by alternating star contractions.

Each round first links every node's larger neighbours to its smallest one, then does the same with its
smaller neighbours, until every node points straight at the smallest node of its component. The number
of links never grows and rounds stay few, whatever the shape or size of a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import persisted


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with the smallest of each node's group added as ``least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``node, other``, comparable, either direction,
    no nulls) but the smallest of each component, which is the component's name."""
    down = links.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                               F.least("node", "other").alias("other")).distinct()
    down, before = persisted(down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return down.select("node", F.col("other").alias("component"))
        before = state
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_smallest(large.distinct())
        down = persisted(small.select("node", F.col("least").alias("other"))
                         .unionByName(small.where("other <> least").select(F.col("other").alias("node"),
                                                                          F.col("least").alias("other"))).distinct())
