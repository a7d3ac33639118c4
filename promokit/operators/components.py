"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promokit.sources.tables import durable


def _attach_to_minimum(links: DataFrame, smaller: bool, hubs: bool) -> DataFrame:
    """One star step: nodes are linked to the least node of a neighbourhood.

    With ``smaller``, each node links itself and its smaller neighbours to the
    least of them; otherwise it links its larger neighbours.
    """
    if smaller:
        seen = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        seen = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    if hubs:
        least = durable(least)
    found = seen.join(least, "node")
    if smaller:
        found = found.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    else:
        found = found.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return found.filter("a != b").distinct()


def components(links: DataFrame, hubs: bool = False) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its least node.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered.
    Large-star and small-star steps alternate until every node points at the
    least node it can reach; the number of steps grows with the logarithm of
    the graph's size. Links of a node to itself and repeated links change
    nothing. With ``hubs``, each step's minima are stored before they are
    joined back, so that adaptive execution can split the links of a node that
    holds a large share of them.
    """
    links = durable(links.select("a", "b").filter("a != b").distinct())
    state = None
    while True:
        links = durable(_attach_to_minimum(_attach_to_minimum(links, False, hubs), True, hubs))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        state = now
