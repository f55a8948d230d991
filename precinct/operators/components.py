"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.storage import write_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots themselves.

    ``root`` is the smallest node of the component. Each round links every node's
    neighbours to the smallest of them, first the larger ones and then the smaller ones,
    until each component is a star around its smallest node. The rounds grow with the
    logarithm of the component sizes, each has as many rows as there are links, and each
    is written, so a lost executor repeats one round at most.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, state = _round(links.distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.where("node != root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("l"))
        after, now = _round(smaller.select("l.*").where("node != root").distinct())
        if now == state:
            return after
        stars, state = after, now


def _round(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` written, and a digest that changes when they do."""
    written = write_checkpoint(links, "component_links")
    return written, tuple(written.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
