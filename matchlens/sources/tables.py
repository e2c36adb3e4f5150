"""Access to the input tables of a data folder.

Every table is one Parquet dataset named `<name>.parquet` below a base folder;
the folder is always an argument, never a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_TABLE = "match_batches"
PRIOR_BATCH_TABLE = "prior_match_batches"  # what was delivered while the patch before was current

TABLES = (
    BATCH_TABLE,
    PRIOR_BATCH_TABLE,
    "match_ids",
    "league_entries",
    "request_failures",
    "label_responses",
    "champion_catalog",
    "item_catalog",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base_dir, name))
