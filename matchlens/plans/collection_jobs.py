"""Collector bookkeeping: crawl lists, resume worklists, failure statistics, batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.text import numeric_suffix
from matchlens.operators import ingest
from matchlens.operators.topk import top_k_per_group
from matchlens.plans import ingest_jobs
from matchlens.plans.ingest_jobs import accepted_documents
from matchlens.sources.batch_files import write_named_files
from matchlens.sources.silver import stored_once
from matchlens.sources.tables import read_table

# Request failures that will not succeed on retry.
PERMANENT_MATCH_ERRORS = ["patch_error", "response_structure_error", "HTTPError 404"]

# Ladder tiers from highest to lowest.
TIER_ORDER = ["CHALLENGER", "GRANDMASTER", "MASTER", "DIAMOND"]


def collection_resume_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match ids still to fetch after a stop: never delivered, not permanently failed.

    Anti-joins on match_id (shuffle on a narrow key) keep this distributed; the
    position is a global rank over the worklist, computed by a range-partitioned
    sort rather than a single-partition window.
    """
    ids = read_table(spark, base_dir, "match_ids")
    delivered = read_table(spark, base_dir, "match_batches").select("match_id")
    failures = (read_table(spark, base_dir, "request_failures")
                .filter(F.col("req_type") == "match_data")
                .groupBy(F.col("request_id").alias("match_id"))
                .agg(F.max(F.col("error_msg").isin(PERMANENT_MATCH_ERRORS).cast("int"))
                     .alias("permanent")))
    todo = (ids.groupBy("match_id").agg(F.min("puuid").alias("puuid"))
            .join(delivered, "match_id", "left_anti")
            .join(failures, "match_id", "left")
            .filter(F.coalesce(F.col("permanent"), F.lit(0)) == 0)
            .withColumn("reason", F.when(F.col("permanent").isNull(), F.lit("new"))
                        .otherwise(F.lit("retry")))
            .withColumn("_n", numeric_suffix(F.col("match_id"))))
    return global_position(todo, ["_n", "match_id"]).select(
        "match_id", "puuid", "reason", "position")


def global_position(df: DataFrame, order: list[str]) -> DataFrame:
    """1-based position of each row in the total order `order`, fully distributed.

    Rows are range-partitioned on the order key and stored with their range's
    number. Numbers within a range and the counts of earlier ranges then come
    from the same boundaries, however Spark sampled them, and no single task
    ever holds all rows.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored_once(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()),
                         "positions")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    offsets = ranged.groupBy("_pid").agg(F.count("*").alias("_size")).select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn("position", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                        .cast("long"))
            .drop("_pid", "_local", "_offset"))


def latest_matches(ids: DataFrame, n: int) -> DataFrame:
    """Per puuid, its distinct match ids ranked by numeric part, most recent first."""
    distinct = ids.select("puuid", "match_id").distinct()
    order = [numeric_suffix(F.col("match_id")).desc(), F.col("match_id").desc()]
    return top_k_per_group(distinct, ["puuid"], order, n)


def latest_matches_per_player(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For every crawled player, the n most recent distinct match ids."""
    ids = read_table(spark, base_dir, "match_ids")
    return latest_matches(ids, n).select("puuid", F.col("rank").cast("int"), "match_id")


def small_match_sample(spark: SparkSession, base_dir: str, fraction: float = 0.25,
                       per_player: int = 5, seed: int = 42) -> DataFrame:
    """A seeded random quarter of players, each with their five most recent matches.

    Exactly floor(fraction * players) players are drawn without replacement:
    every player gets a seeded hash priority and the smallest priorities win,
    found with a distributed global position instead of a driver-side sample.
    """
    ids = read_table(spark, base_dir, "match_ids")
    players = ids.groupBy("puuid").agg(F.min("summoner_id").alias("summoner_id"))
    total = players.count()
    k = int(fraction * total)
    ranked = global_position(
        players.withColumn("_prio", F.xxhash64(F.lit(seed), F.col("puuid")))
        .select("puuid", "summoner_id", "_prio"), ["_prio", "puuid"])
    sampled = ranked.filter(F.col("position") <= k).select("puuid", "summoner_id")
    return (latest_matches(ids.join(sampled.select("puuid"), "puuid", "left_semi"), per_player)
            .join(sampled, "puuid")
            .select("puuid", "match_id", "summoner_id", F.col("rank").cast("int")))


def summoner_id_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the apex and division ladder lists, one row per summoner."""
    entries = read_table(spark, base_dir, "league_entries")
    tier_rank = F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("tier"))
    best = F.min(F.when(tier_rank > 0, tier_rank))
    return (entries.groupBy("summoner_id")
            .agg(F.max((F.col("source_list") == "apex").cast("int")).alias("_apex"),
                 F.max((F.col("source_list") == "division").cast("int")).alias("_div"),
                 best.alias("_best"))
            .select("summoner_id",
                    (F.col("_apex") == 1).alias("in_apex"),
                    (F.col("_div") == 1).alias("in_division"),
                    F.element_at(F.array(*[F.lit(t) for t in TIER_ORDER]),
                                 F.col("_best").cast("int")).alias("best_tier")))


def unresolved_summoners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ladder players with no known global id, and whether a lookup failed before."""
    entries = read_table(spark, base_dir, "league_entries")
    unresolved = (entries.groupBy("summoner_id")
                  .agg(F.count("puuid").alias("_known"))
                  .filter(F.col("_known") == 0).select("summoner_id"))
    failures = (read_table(spark, base_dir, "request_failures")
                .filter(F.col("req_type") == "puuid")
                .groupBy(F.col("request_id").alias("summoner_id"))
                .agg(F.count(F.lit(1)).alias("failures")))
    return (unresolved.join(failures, "summoner_id", "left")
            .select("summoner_id", F.col("failures").isNotNull().alias("failed_before"),
                    F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))


def failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines, distinct requests and first/last time per request type and error."""
    return (read_table(spark, base_dir, "request_failures")
            .groupBy("req_type", "error_msg")
            .agg(F.count(F.lit(1)).alias("log_lines"),
                 F.count_distinct("request_id").alias("distinct_requests"),
                 F.min("logged_at").alias("first_logged"),
                 F.max("logged_at").alias("last_logged")))


def batch_file_rollover(spark: SparkSession, base_dir: str, rows_per_file: int = 100,
                        patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    """Number accepted matches in arrival order and name their batch file by row range."""
    docs = accepted_documents(spark, base_dir, patch=patch).select("match_id", "ingested_at")
    numbered = global_position(docs, ["ingested_at", "match_id"]).withColumnRenamed(
        "position", "row_number")
    batch = F.ceil(F.col("row_number") / F.lit(rows_per_file)).cast("long")
    total = numbered.agg(F.max("row_number")).collect()[0][0] or 0
    last = F.least(batch * rows_per_file, F.lit(total))
    first = (batch - 1) * rows_per_file + 1
    return numbered.select(
        "match_id", "row_number", batch.alias("batch_no"),
        F.format_string(f"patch_{patch}_rows_%d_to_%d.csv", first, last).alias("file_name"))


# Reference SQL (DuckDB, over the input tables as views) used to test the jobs above.
COLLECTION_RESUME_WORKLIST_SQL = r"""
WITH ids AS (SELECT match_id, min(puuid) AS puuid FROM match_ids GROUP BY match_id),
fails AS (
  SELECT request_id AS match_id,
    max((error_msg IN ('patch_error', 'response_structure_error', 'HTTPError 404'))::INTEGER)
      AS permanent
  FROM request_failures WHERE req_type = 'match_data' GROUP BY request_id
),
todo AS (
  SELECT i.match_id, i.puuid, CASE WHEN f.permanent IS NULL THEN 'new' ELSE 'retry' END AS reason
  FROM ids i LEFT JOIN fails f ON i.match_id = f.match_id
  WHERE i.match_id NOT IN (SELECT match_id FROM match_batches WHERE match_id IS NOT NULL)
    AND coalesce(f.permanent, 0) = 0
)
SELECT match_id, puuid, reason,
  row_number() OVER (ORDER BY TRY_CAST(regexp_extract(match_id, '(\d+)$', 1) AS BIGINT),
                     match_id) AS position
FROM todo
"""

LATEST_MATCHES_PER_PLAYER_SQL = r"""
SELECT puuid, rank::INTEGER AS rank, match_id FROM (
  SELECT puuid, match_id, row_number() OVER (
    PARTITION BY puuid
    ORDER BY TRY_CAST(regexp_extract(match_id, '(\d+)$', 1) AS BIGINT) DESC, match_id DESC) AS rank
  FROM (SELECT DISTINCT puuid, match_id FROM match_ids)
) WHERE rank <= 5
"""

SUMMONER_ID_UNION_SQL = """
SELECT summoner_id,
  bool_or(source_list = 'apex') AS in_apex,
  bool_or(source_list = 'division') AS in_division,
  CASE min(CASE tier WHEN 'CHALLENGER' THEN 1 WHEN 'GRANDMASTER' THEN 2 WHEN 'MASTER' THEN 3
                     WHEN 'DIAMOND' THEN 4 END)
    WHEN 1 THEN 'CHALLENGER' WHEN 2 THEN 'GRANDMASTER' WHEN 3 THEN 'MASTER'
    WHEN 4 THEN 'DIAMOND' END AS best_tier
FROM league_entries GROUP BY summoner_id
"""

UNRESOLVED_SUMMONERS_SQL = """
WITH unresolved AS (
  SELECT summoner_id FROM league_entries GROUP BY summoner_id HAVING count(puuid) = 0
), fails AS (
  SELECT request_id AS summoner_id, count(*) AS failures
  FROM request_failures WHERE req_type = 'puuid' GROUP BY request_id
)
SELECT u.summoner_id, f.failures IS NOT NULL AS failed_before,
  coalesce(f.failures, 0) AS failures
FROM unresolved u LEFT JOIN fails f ON u.summoner_id = f.summoner_id
"""

FAILURE_SUMMARY_SQL = """
SELECT req_type, error_msg, count(*) AS log_lines, count(DISTINCT request_id) AS distinct_requests,
  min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM request_failures GROUP BY req_type, error_msg
"""

BATCH_FILE_ROLLOVER_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, numbered AS (
  SELECT match_id, row_number() OVER (ORDER BY ingested_at, match_id) AS row_number
  FROM accepted
), batched AS (
  SELECT *, CAST(ceil(row_number / 100.0) AS BIGINT) AS batch_no FROM numbered
)
SELECT match_id, row_number, batch_no,
  'patch_15.6_rows_' || min(row_number) OVER (PARTITION BY batch_no) || '_to_'
    || max(row_number) OVER (PARTITION BY batch_no) || '.csv' AS file_name
FROM batched
"""


def write_batch_files(spark: SparkSession, base_dir: str, out_dir: str, rows_per_file: int = 100) -> None:
    """One CSV file per roll-over batch, under the batch's file name in the new folder `out_dir`."""
    numbered = batch_file_rollover(spark, base_dir, rows_per_file)
    docs = read_table(spark, base_dir, "match_batches")
    keys = accepted_documents(spark, base_dir).select("match_id", "batch_file", "ingested_at")
    rows = (docs.join(keys, ["match_id", "batch_file", "ingested_at"], "left_semi")
            .dropDuplicates(["match_id"]).join(numbered, "match_id"))
    write_named_files(rows.select("summoner_id", "puuid", "match_id", "match_data", "file_name"), "file_name", out_dir)
