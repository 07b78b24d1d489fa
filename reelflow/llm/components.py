"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.shared import cut_lineage


def _attach_to_least(links: DataFrame) -> DataFrame:
    """For links (u, v): each v of u linked to the least node among u and its partners."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); a component is named by its least node.

    Each round is a few grouped minima and equi-joins on a table that never
    grows beyond the number of links; the number of rounds grows with the
    logarithm of the longest chain. Only a row count and a checksum reach the
    driver. Self-links and repeated links are harmless, an empty table gives
    an empty result.
    """
    state = None
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_attach_to_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        small = _attach_to_least(large)
        edges = cut_lineage(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                            .union(small.select("u", F.col("least").alias("v")))
                            .where("u <> v").distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
