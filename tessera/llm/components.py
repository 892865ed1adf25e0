"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has two long columns, the ends of each link. Each round hangs
    every node's larger neighbours, then its smaller ones, onto the smallest
    neighbour. The links never grow in number, and when a round changes
    nothing each component is a star around its root. Only the count and
    checksum of the links come to the driver.
    """
    a, b = links.columns
    stars = written(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    seen = _digest(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("smallest"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("smallest").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("smallest"))
        smaller = larger.join(least, "node").where("root != smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        stars = written(smaller.union(least).distinct(), "links")
        now = _digest(stars)
        if now == seen:
            return stars
        seen = now


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
