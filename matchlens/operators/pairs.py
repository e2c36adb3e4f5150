"""Compare all champions of a role, from one row per champion and feature.

Two champions meet on each feature that both have, so the work is spread over
roles and features, and partial sums per pair are formed before any shuffle.
A feature that is missing counts as 0 in a product and needs no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE = "team_position"
NAME = "champion_name"
OTHER = "other_champion"
# Digits that decide an order, so that rounding errors don't break ties.
SORT_DIGITS = 10


def with_presence(values: DataFrame) -> DataFrame:
    """Add a feature of value 0 to every champion, so that pairs without a common feature meet too."""
    everyone = values.select(ROLE, NAME).distinct()
    return values.select(ROLE, NAME, "feature", "value").unionByName(
        everyone.select(ROLE, NAME, F.lit("").alias("feature"), F.lit(0.0).alias("value")))


def unit_length(values: DataFrame, margin: float = 0.0) -> DataFrame:
    """Divide each value by the length of its champion's vector plus `margin`; NULL where that is 0."""
    length = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy(ROLE, NAME))) + F.lit(margin)
    return values.select(ROLE, NAME, "feature", F.try_divide("value", length).alias("value"))


def pair_sums(values: DataFrame, term: Column, name: str) -> DataFrame:
    """Sum of `term` over the common features of every ordered pair of different champions in a role.

    `values` has team_position, champion_name, feature and value, one row each.
    `term` refers to the two sides as `value` and `other_value`.
    """
    others = values.select(ROLE, "feature", F.col(NAME).alias(OTHER), F.col("value").alias("other_value"))
    return (values.join(others, [ROLE, "feature"]).where(F.col(NAME) != F.col(OTHER))
            .groupBy(ROLE, NAME, OTHER).agg(F.sum(term).alias(name)))


def dot_products(values: DataFrame, name: str) -> DataFrame:
    """Dot product of every ordered pair of different champions that share a feature."""
    return pair_sums(values, F.col("value") * F.col("other_value"), name)


def ranked(pairs: DataFrame, score: str, k: int, descending: bool) -> DataFrame:
    """The first k partners of each champion by score, ties by name, with their rank from 1."""
    rounded = F.round(score, SORT_DIGITS)
    order = Window.partitionBy(ROLE, NAME).orderBy(rounded.desc() if descending else rounded.asc(), OTHER)
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
