"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the least id it is connected with, for each end of a link (a, b).

    Links are rewired towards the least neighbour of either end, first for
    larger and then for smaller neighbours, until every component is a star.
    The least neighbour is an aggregate joined back to the links, so a node with
    very many links is never gathered in one place.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct()
    stars, before = tables.store(stars, "stars"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (stars.select(F.col("node").alias("id"), F.col("root").alias("label"))
                    .union(stars.select("root", "root")).distinct())
        before = state
        ways = stars.union(stars.select("root", "node"))
        least = ways.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        larger = ways.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        larger = larger.filter("node != root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(least, "node")
        stars = tables.store(
            smaller.select(F.col("root").alias("node"), F.col("m").alias("root")).filter("node != root")
            .union(least.select("node", F.col("m").alias("root"))).distinct(), "stars")
