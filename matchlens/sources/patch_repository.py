"""Aggregate tables of several patches side by side, each patch published as a whole.

A build of a patch writes its tables into a folder of its own and is entered in
the list of publications last. Readers take the latest entry of a patch. So they
never see half a build, building a patch leaves others as they are, and nothing is
removed; folders of earlier builds stay until their owner expires them.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

GRANULARITIES = ("champion_x_role", "champion_x_role_x_user", "counter_stats_dfs_by_role")


def _known(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"unknown granularity {granularity!r}; there are {', '.join(GRANULARITIES)}")
    return granularity


@dataclass
class PatchRepository:
    """Stored tables below `root`, a folder that all executors reach."""

    spark: SparkSession
    root: str

    def publish(self, patch: str, tables: dict[str, DataFrame]) -> None:
        """Store a patch's tables, one for each granularity, in place of its earlier ones.

        Every table has a team_position, by which its files are divided.
        """
        if missing := set(GRANULARITIES) - {_known(g) for g in tables}:
            raise ValueError(f"patch {patch} lacks {', '.join(sorted(missing))}")
        build = f"{self.root}/tables/patch={patch}/build-{uuid.uuid4().hex}"
        for granularity, table in tables.items():
            (table.withColumn("role", F.col("team_position")).write.partitionBy("role")
             .parquet(f"{build}/{granularity}"))
        now = datetime.datetime.now(datetime.UTC).isoformat(timespec="microseconds")
        self.spark.createDataFrame([(patch, build, now)], "patch string, build string, published_at string").coalesce(
            1).write.mode("append").parquet(f"{self.root}/publications")

    def builds(self) -> dict[str, str]:
        """The folder of each patch's latest build."""
        try:
            entries = self.spark.read.parquet(f"{self.root}/publications")
        except AnalysisException:
            return {}
        latest = entries.groupBy("patch").agg(F.max(F.struct("published_at", "build")).alias("last"))
        return {r.patch: r.last.build for r in latest.collect()}

    def table(self, patch: str, granularity: str, role: str | None = None) -> DataFrame:
        """A stored table, or the part of one role; only that role's files are read."""
        _known(granularity)
        builds = self.builds()
        if patch not in builds:
            raise ValueError(f"no tables of patch {patch!r}; there are {', '.join(sorted(builds)) or 'none'}")
        found = self.spark.read.parquet(f"{builds[patch]}/{granularity}")
        return (found if role is None else found.where(F.col("role") == role)).drop("role")
