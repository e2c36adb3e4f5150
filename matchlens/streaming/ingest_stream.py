"""Incremental ingest of arriving batch rows with Structured Streaming.

Raw rows land as Parquet files in a landing folder, in arrival order. One
streaming query reads them (file source, checkpointed offsets) and processes
each micro-batch in `foreachBatch`:

* every row is parsed once and classified like the batch ingest;
* rejected rows go to an append-only dead-letter log (JSON lines);
* passing rows are reduced to the first copy of each match inside the batch
  and compared with the keys of matches already ingested; new matches append
  their participants and their key, later copies are recorded;
* participants that arrive more than three days after their hour closed are
  counted apart.

Keys are stored by the day of the game. All copies of a match have the same day,
so a micro-batch reads the keys of the days that its own rows are from and no
others: what it must know stays bounded however long the stream runs, and a copy is
still recognised after months.

A second query counts the games of every hour from the appended participants. It
keeps the open hours in Spark's state store, and a watermark drops an hour three
days after it closed. It also drops the rows of a replayed batch, which stand twice
in the participant files.

Every output of micro-batch `b` goes to a fresh `batch=b/attempt=<id>`
folder, and a commit marker for (b, attempt) is written last. Readers keep
one committed attempt per batch, so a batch replayed after a crash (the
checkpointed source offsets replay exactly the unfinished batch) is counted
once and no file is ever removed: exactly-once results across any number of
stops and restarts.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from matchlens.operators import ingest
from matchlens.sources.match_schema import MATCH_SCHEMA, narrowed

RAW_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("summoner_id", T.StringType()),
    T.StructField("puuid", T.StringType()),
    T.StructField("match_data", T.StringType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# What the stream keeps of a document. The rest is read too, to tell whether the text is valid, but not stored.
PARTICIPANT_FIELDS = ("participantId", "puuid", "championName", "teamPosition", "win")
STREAMED_SCHEMA = narrowed(MATCH_SCHEMA, {"info", "gameCreation", "gameVersion", "queueId", "participants", *PARTICIPANT_FIELDS})

LATE_AFTER_HOUR = "3 days"
STATE_KEPT = "73 hours"  # from the start of an hour until its last row may arrive
DEDUP_HORIZON_DAYS = 7

MATCH_KEYS = ("match_id string, first_ingested_at timestamp_ntz, batch_file string, game_day date, batch int, "
              "attempt string")
PARTICIPANT_ROWS = ("match_id string, participant_pos int, champion_name string, team_position string, win boolean, "
                    "game_creation timestamp_ntz, first_ingested_at timestamp_ntz, batch int, attempt string")


@dataclass
class StreamOutputs:
    """Locations of the sink tables of one ingest stream."""

    root: str

    @property
    def participants(self) -> str:
        return f"{self.root}/participants"

    @property
    def keys(self) -> str:
        return f"{self.root}/match_keys"

    @property
    def copies(self) -> str:
        return f"{self.root}/later_copies"

    @property
    def dead_letter(self) -> str:
        return f"{self.root}/dead_letter"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def late(self) -> str:
        return f"{self.root}/late_rows"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def hourly_commits(self) -> str:
        return f"{self.root}/hourly_commits"


# Microsecond timestamps in the JSON lines of the dead-letter log.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _write(df: DataFrame, path: str, batch_id: int, attempt: str, fmt: str = "parquet") -> None:
    (df.write.mode("errorifexists").option("timestampFormat", JSON_TIME_FORMAT)
     .option("timestampNTZFormat", JSON_LOCAL_TIME_FORMAT)
     .format(fmt).save(f"{path}/batch={batch_id}/attempt={attempt}"))


def _commit(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id, attempt)], "batch int, attempt string").coalesce(1).write.mode(
        "errorifexists").parquet(f"{commits}/batch={batch_id}/attempt={attempt}")


def _committed(spark: SparkSession, commits: str) -> DataFrame:
    """One committed attempt per micro-batch (the first, if a replay committed again)."""
    try:
        entries = spark.read.schema("batch int, attempt string").parquet(commits)
    except AnalysisException:
        return spark.createDataFrame([], "batch int, attempt string")
    return entries.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def _read(spark: SparkSession, commits: str, path: str, fmt: str = "parquet",
          schema: str | None = None) -> DataFrame:
    reader = spark.read.format(fmt).option("timestampFormat", JSON_TIME_FORMAT).option(
        "timestampNTZFormat", JSON_LOCAL_TIME_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).join(F.broadcast(_committed(spark, commits)), ["batch", "attempt"], "left_semi")


def _earlier_keys(spark: SparkSession, out: StreamOutputs, batch_id: int, days: list[datetime.date]) -> DataFrame:
    """Matches of earlier micro-batches whose games were played on one of the days. Only the folders of these days are listed."""
    folders = f"{out.keys}/game_day={{{','.join(map(str, days))}}}"
    try:
        keys = spark.read.schema(MATCH_KEYS).option("basePath", out.keys).parquet(folders)
    except AnalysisException:  # no match of these days so far
        return spark.createDataFrame([], "match_id string")
    return keys.where(F.col("batch") < batch_id).join(
        F.broadcast(_committed(spark, out.commits)), ["batch", "attempt"], "left_semi").select("match_id")


def _closes(window_start: Column) -> Column:
    """The last moment at which a row of an hour counts."""
    return window_start + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {LATE_AFTER_HOUR}")


def process_batch(batch: DataFrame, batch_id: int, out: StreamOutputs,
                  queue_id: int = ingest.RANKED_SOLO_QUEUE,
                  patch: str = ingest.CURRENT_PATCH) -> None:
    """Route one micro-batch to the dead-letter, participant, key, copy and count sinks."""
    spark = batch.sparkSession
    attempt = "a" + uuid.uuid4().hex
    # Adaptive execution is off inside a stream, so the number of tasks, and of files that each sink gets, is set here.
    tasks = spark.sparkContext.defaultParallelism
    played = ingest.utc_from_millis(F.col("doc.info.game_creation"))
    status = (F.when(F.col("pre_status") != "parsed", F.col("pre_status"))
              .when(~F.coalesce(F.col("queue_id") == queue_id, F.lit(False)),
                    F.lit("wrong_queue"))
              .when(~ingest.version_matches(F.col("game_version"), patch),
                    F.lit("wrong_patch"))
              .otherwise(F.lit("pass")))
    rows = (ingest.classify_raw(batch, STREAMED_SCHEMA).drop("match_data")
            .withColumn("status", status)
            .withColumn("game_day", F.coalesce(F.to_date(played), F.lit(datetime.date(1970, 1, 1))))
            .withColumn("row_id", F.monotonically_increasing_id())
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _write(rows.filter(F.col("status") != "pass").select(
            F.lit("match_data").alias("req_type"), F.col("match_id").alias("request_id"),
            F.col("status").alias("error_msg"), "batch_file", "ingested_at"),
            out.dead_letter, batch_id, attempt, "json")

        # Copies are told apart by narrow columns; the documents stay where they were parsed.
        passing = rows.filter(F.col("status") == "pass").select("row_id", "match_id", "ingested_at", "batch_file", "game_day")
        days = [r.game_day for r in passing.select("game_day").distinct().collect()]
        # Only keys that this batch needs are shuffled, not all of its days, which grow with every batch of the same days.
        # What is broadcast is one micro-batch's ids, however many matches were ingested before.
        earlier = (_earlier_keys(spark, out, batch_id, days)
                   .join(F.broadcast(passing.select("match_id")), "match_id", "left_semi")
                   .repartition(tasks, "match_id").dropDuplicates(["match_id"]))
        is_new = (F.col("_copy") == 1) & F.col("_known").isNull()
        matches = (passing.repartition(tasks, "match_id").withColumn("_copy", ingest.copy_rank())
                   .join(earlier.withColumn("_known", F.lit(True)), "match_id", "left")
                   .withColumn("is_new", is_new).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            _write(matches.filter(~F.col("is_new")).select("match_id", "ingested_at"), out.copies, batch_id, attempt)
            new = matches.filter("is_new")
            # One file for each day of games.
            (new.select("match_id", F.col("ingested_at").alias("first_ingested_at"), "batch_file", "game_day",
                        F.lit(batch_id).alias("batch"), F.lit(attempt).alias("attempt"))
             .repartition(tasks, "game_day")
             .write.mode("append").partitionBy("game_day", "batch", "attempt").parquet(out.keys))
            docs = ingest.documents_table(rows.join(F.broadcast(new.select("row_id")), "row_id").withColumn(
                "accepted_for", F.array(F.lit(ingest.acceptance_key((queue_id,))))))
            _write(docs.select("match_id", "game_creation", F.col("ingested_at").alias("first_ingested_at"),
                               F.posexplode("participants").alias("participant_pos", "p"))
                   .filter(ingest.has_role(F.col("p.team_position")))
                   .select("match_id", "participant_pos", "p.*", "game_creation", "first_ingested_at"),
                   out.participants, batch_id, attempt)
        finally:
            matches.unpersist()
    finally:
        rows.unpersist()
    parts = spark.read.schema(PARTICIPANT_ROWS).parquet(f"{out.participants}/batch={batch_id}/attempt={attempt}")
    window_start = F.date_trunc("hour", F.col("game_creation"))
    _write(parts.filter(F.col("first_ingested_at") > _closes(window_start))
           .groupBy(window_start.alias("window_start"), "champion_name", "team_position")
           .agg(F.count("*").alias("late_rows")).coalesce(tasks), out.late, batch_id, attempt)
    _commit(spark, out.commits, batch_id, attempt)


def run_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1, once: bool = True,
                      queue_id: int = ingest.RANKED_SOLO_QUEUE,
                      patch: str = ingest.CURRENT_PATCH,
                      schema: T.StructType = RAW_SCHEMA):
    """Start the ingest stream; with `once` it processes the backlog and stops.

    Files are taken oldest first, `files_per_trigger` per micro-batch, so a
    micro-batch never mixes rows that arrived far apart. `schema` must list the
    raw columns plus any partition columns of the landing layout.
    """
    out = StreamOutputs(out_dir)
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))
    writer = (reader.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, out, queue_id, patch))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def run_hourly_counts(spark: SparkSession, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1000,
                      once: bool = True) -> StreamingQuery:
    """Count the games of every hour from the participants that the ingest stream appended.

    Each micro-batch writes the totals of the hours that it changed. A row is counted
    if it arrived up to three days after its hour closed; then the hour leaves the state.
    With `once` the query takes what is there and stops, otherwise it goes on.
    """
    out = StreamOutputs(out_dir)
    window_start = F.date_trunc("hour", F.col("game_creation"))
    since_epoch = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', game_creation)")
    rows = (spark.readStream.schema(PARTICIPANT_ROWS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(out.participants)
            .where(F.col("first_ingested_at") <= _closes(window_start))
            .withColumn("played_at", F.timestamp_micros(since_epoch))
            .withWatermark("played_at", STATE_KEPT)
            .dropDuplicates(["match_id", "participant_pos", "played_at"]))
    counts = rows.groupBy(F.window("played_at", "1 hour"), window_start.alias("window_start"), "champion_name",
                          "team_position").agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))

    def store(changed: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        _write(changed.drop("window"), out.hourly, batch_id, attempt)
        _commit(changed.sparkSession, out.hourly_commits, batch_id, attempt)

    writer = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def ingested_participants(spark: SparkSession, out_dir: str) -> DataFrame:
    """The participant table appended by the stream."""
    out = StreamOutputs(out_dir)
    return _read(spark, out.commits, out.participants).select(
        "match_id", "participant_id", "puuid", "champion_name", "team_position", "win",
        "first_ingested_at")


def dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dead-letter log: one line per rejected raw row."""
    out = StreamOutputs(out_dir)
    schema = ("req_type string, request_id string, error_msg string, batch_file string, "
              "ingested_at timestamp_ntz, batch int, attempt string")
    return _read(spark, out.commits, out.dead_letter, "json", schema).select(
        "req_type", "request_id", "error_msg", "batch_file", "ingested_at")


def dedup_report(spark: SparkSession, out_dir: str,
                 horizon_days: int = DEDUP_HORIZON_DAYS) -> DataFrame:
    """Per ingested match: first arrival, copies within the horizon and late copies."""
    out = StreamOutputs(out_dir)
    keys = _read(spark, out.commits, out.keys, schema=MATCH_KEYS).select("match_id", "first_ingested_at", "batch_file")
    copies = _read(spark, out.commits, out.copies).select("match_id", "ingested_at")
    horizon = F.col("first_ingested_at") + F.expr(f"INTERVAL {horizon_days} DAYS")
    counts = (copies.join(keys.select("match_id", "first_ingested_at"), "match_id")
              .groupBy("match_id")
              .agg(F.count_if(F.col("ingested_at") <= horizon).alias("copies_within_horizon"),
                   F.count_if(F.col("ingested_at") > horizon).alias("late_copies")))
    return (keys.join(counts, "match_id", "left")
            .select("match_id", "first_ingested_at", "batch_file",
                    F.coalesce("copies_within_horizon", F.lit(0)).cast("long")
                    .alias("copies_within_horizon"),
                    F.coalesce("late_copies", F.lit(0)).cast("long").alias("late_copies")))


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly games per champion-role by game start, with the late rows reported beside."""
    out = StreamOutputs(out_dir)
    hour = ["window_start", "champion_name", "team_position"]
    latest = _read(spark, out.hourly_commits, out.hourly).groupBy(hour).agg(
        F.max_by(F.struct("games", "wins"), "batch").alias("last"))
    late = _read(spark, out.commits, out.late).groupBy(hour).agg(F.sum("late_rows").alias("late_rows"))
    same = [latest[c].eqNullSafe(late[c]) for c in hour]
    return latest.join(late, same, "left").select(
        *(latest[c] for c in hour), "last.games", "last.wins", F.coalesce("late_rows", F.lit(0)).alias("late_rows"))
