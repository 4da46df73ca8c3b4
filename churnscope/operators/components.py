"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``node``, ``other``) but the roots themselves.

    The root is the smallest node of a component. Each pass points the larger
    neighbours of a node to its smallest one, then does the same among the
    smaller neighbours, until only stars around the roots are left. The number
    of passes grows with the logarithm of the graph, and the number of links
    never grows.
    """
    links = stored(links.where("node != other").select("node", "other").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = stored(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")), "least-neighbours")
        large = both.where("other > node").join(least, "node")
        large = stored(large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(), "links")
        least = stored(large.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
        small = large.join(least, "node").where("other != least")
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = stored(small.unionByName(least.withColumnRenamed("least", "other")).distinct(), "links")
