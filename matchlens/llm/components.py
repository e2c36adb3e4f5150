"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.shared import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Links run from large to small."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component_id) for every linked node; the id is the component's smallest node.

    `links` has two columns of node ids, in any direction, repeats and loops
    allowed. Nodes without links are not listed. Each pass keeps one row per
    link, never a list of neighbours, so a node with very many links is only a
    frequent join key. Every pass is stored, which keeps the plan short.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        if not state[0]:
            break
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
