"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import written


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, root), for links (a, b).

    Every round hangs each node's neighbours on the smallest of them, first the larger ones, then the
    smaller ones; the links end as stars around the roots after a number of rounds that grows with the
    logarithm of the longest path. Rounds are written to the shared folder. Null ends and loops are ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    stars, seen = written(stars, "links"), None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).union(stars.select("root", "node"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        moved = large.join(least, "node").where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        stars = written(moved.union(least.select("node", "m")).distinct(), "links")
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
