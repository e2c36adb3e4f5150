"""Skew-safe top-k per group.

A plain `row_number() OVER (PARTITION BY g ORDER BY ...)` sends every row of a
group to one task; when one key holds a large share of the data (a hot source
player) that task becomes the job. Ranking runs in two rounds instead: first
per (group, salt) where the salt spreads a group over many tasks, keeping k
rows each, then per group over at most k * salts candidates. The result is
exactly the global top k because every global top-k row is in the top k of
its own salt bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_on: Sequence[str] | None = None,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows ranked 1..k within each group by `order` (which must be a total order).

    `salt_on` names the columns hashed into the salt (default: all columns).
    """
    cols = list(salt_on) if salt_on else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    candidates = first.filter(F.col("_r") <= k).drop("_r", "_salt")
    return (candidates
            .withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .filter(F.col(rank_col) <= k))
