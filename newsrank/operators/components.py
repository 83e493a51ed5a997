"""Connected components of a table of links, found by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.session import materialize


def _closer(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them instead of to the node itself.

    ``links`` hold ``(high, low)`` with high > low.  With ``smaller_only`` a node hands on its
    smaller neighbours and itself, otherwise its larger ones (Kiveris et al., 2014).
    """
    if smaller_only:
        seen = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        seen = links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")), F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("x")).select("x.*")
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("n"), F.least("node", "least").alias("least"))
    moved = seen.join(least, F.col("node") == F.col("n"))
    if smaller_only:
        handed = moved.select(F.explode(F.array("node", "other")).alias("high"), F.col("least").alias("low"))
    else:
        handed = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return handed.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``) but the smallest of
    each component, which names it.  An empty table of links gives an empty result.

    Each round writes its links as a table, so a lost executor costs one round at most.
    Rounds grow with the logarithm of the longest chain, and a hub's links are one row each.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = materialize(ordered.where("high > low").distinct(), "links")
    digest = None
    while True:
        links = materialize(_closer(_closer(links, False), True), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == digest or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        digest = now
