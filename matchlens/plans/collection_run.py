"""A collector's run over its worklist that can stop at any time and go on after the last saved batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.plans.collection_jobs import collection_resume_worklist

FAILURE = "req_type string, request_id string, error_msg string, patch string, logged_at timestamp"
POSITION = "position long"


@dataclass
class CollectionRun:
    """A stored worklist in `folder`, how far it was fetched, and the failure log that later worklists read.

    The log is a Parquet folder with the columns of request_failures.
    """

    spark: SparkSession
    folder: str
    failure_log: str

    def start(self, base_dir: str) -> None:
        """Store the worklist, so that positions keep their meaning while matches arrive. Fails if the run exists."""
        self.spark.createDataFrame([(0,)], POSITION).write.parquet(f"{self.folder}/positions")
        collection_resume_worklist(self.spark, base_dir).write.parquet(f"{self.folder}/worklist")

    def save_batch(self, position: int, failures: list[tuple[str, str, str]], patch: str) -> None:
        """Record that all ids up to `position` were tried; `failures` has (req_type, request_id, error_msg) of this batch.

        Failures are written first. A stop in between makes the next run repeat the
        batch and log them again, which a worklist doesn't mind; none is ever lost.
        """
        if failures:
            rows = self.spark.createDataFrame([(*f, patch, None) for f in failures], FAILURE)
            rows.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.failure_log)
        self.spark.createDataFrame([(position,)], POSITION).coalesce(1).write.mode("append").parquet(f"{self.folder}/positions")

    def remaining(self) -> DataFrame:
        """The ids after the last saved batch, with their positions."""
        reached = self.spark.read.schema(POSITION).parquet(f"{self.folder}/positions").agg(F.max("position")).first()[0]
        return self.spark.read.parquet(f"{self.folder}/worklist").where(F.col("position") > reached)
