"""The ingest stream over landing files, stopped and restarted, equals the batch job."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.operators import ingest
from matchlens.plans import ingest_jobs
from matchlens.streaming import ingest_stream
from tests.support import assert_same_rows, data_dir

SCHEMA = T.StructType(ingest_stream.RAW_SCHEMA.fields + [T.StructField("day", T.DateType())])


def _stage(spark, folder, landing, days, clock):
    raw = spark.read.parquet(f"{folder}/match_batches.parquet").withColumn(
        "day", F.to_date("ingested_at"))
    before = {os.path.join(r, f) for r, _, fs in os.walk(landing) for f in fs}
    (raw.filter(F.col("day").isin(days)).repartition("day").write.mode("append")
     .partitionBy("day").parquet(landing))
    new = sorted(os.path.join(r, f) for r, _, fs in os.walk(landing) for f in fs
                 if f.endswith(".parquet") and os.path.join(r, f) not in before)
    for path in new:
        os.utime(path, (clock, clock))
        clock += 2
    return clock


def test_stream_with_restart_equals_batch(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    days = sorted(r[0] for r in spark.read.parquet(f"{folder}/match_batches.parquet")
                  .select(F.to_date("ingested_at")).distinct().collect())
    clock = 1_000_000_000
    for part in (days[: len(days) // 3], days[len(days) // 3:]):
        clock = _stage(spark, folder, landing, part, clock)
        ingest_stream.run_ingest_stream(spark, landing, out, ckpt, files_per_trigger=4,
                                        schema=SCHEMA)
        counts = ingest_stream.run_hourly_counts(spark, out, f"{root}/counts", files_per_trigger=20)
    streamed = ingest_stream.ingested_participants(spark, out)
    batch = ingest_jobs.participants(spark, folder).select(
        "match_id", "participant_id", "puuid", "champion_name", "team_position", "win",
        F.col("ingested_at").alias("first_ingested_at"))
    assert_same_rows(streamed, batch, ["match_id", "participant_id"])

    triage = {(r.status): r.rows for r in ingest_jobs.raw_row_triage(spark, folder)
              .groupBy("status").agg(F.sum("rows").alias("rows")).collect()}
    dead = ingest_stream.dead_letters(spark, out)
    assert dead.count() == sum(v for k, v in triage.items()
                               if k not in ("accepted", "duplicate"))
    report = ingest_stream.dedup_report(spark, out)
    assert report.count() == triage["accepted"]
    copies = report.agg(F.sum("copies_within_horizon") + F.sum("late_copies")).first()[0]
    assert copies == triage["duplicate"]
    hours = ingest_stream.hourly_counts(spark, out).cache()
    hourly = hours.agg(F.sum("games")).first()[0]
    start = F.date_trunc("hour", F.col("game_creation"))
    on_time = ingest_jobs.participants(spark, folder).filter(
        F.col("ingested_at") <= start + F.expr("INTERVAL 1 HOUR") + F.expr("INTERVAL 3 DAYS"))
    assert hourly == on_time.count()
    # Hours that closed more than three days ago have left the state.
    kept = counts.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert 0 < kept < hours.count()


def _match(number: int, played: datetime.datetime) -> str:
    """A made-up match document with one participant."""
    millis = int(played.replace(tzinfo=datetime.UTC).timestamp() * 1000)
    player = {"participantId": 1, "puuid": "p", "championName": "Ahri", "teamPosition": "MIDDLE", "teamId": 100, "win": True}
    return json.dumps({"metadata": {"matchId": f"NA1_{number}"}, "info": {
        "queueId": 420, "gameVersion": "15.6.1", "gameCreation": millis, "participants": [player], "teams": []}})


def test_copies_are_recognised_long_after_their_match(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    start = datetime.datetime(2025, 3, 1, 12, 30)
    day = datetime.timedelta(days=1)
    # Match, days from its game to its arrival. Match 1 comes again after 2 and 40 days; 3 is late for its hour.
    for step in ([(1, 0), (2, 0)], [(1, 2), (3, 5)], [(1, 40), (4, 40), (4, 41)]):
        rows = [(f"NA1_{n}", "s", "p", _match(n, start + (0 if n < 4 else 40) * day), "f.csv", start + after * day) for n, after in step]
        spark.createDataFrame(rows, ingest_stream.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        ingest_stream.run_ingest_stream(spark, landing, out, ckpt)
        ingest_stream.run_hourly_counts(spark, out, f"{root}/counts")
    got = {r.match_id: tuple(r)[3:] for r in ingest_stream.dedup_report(spark, out).collect()}
    assert got == {"NA1_1": (1, 1), "NA1_2": (0, 0), "NA1_3": (0, 0), "NA1_4": (1, 0)}
    assert ingest_stream.ingested_participants(spark, out).count() == 4
    hours = {(r.window_start.replace(tzinfo=None), r.games, r.wins, r.late_rows) for r in ingest_stream.hourly_counts(spark, out).collect()}
    first = start.replace(minute=0)
    assert hours == {(first, 2, 2, 1), (first + 40 * day, 1, 1, 0)}


def _files(folder: str) -> list[str]:
    return [os.path.join(top, f) for top, _, found in os.walk(folder) for f in found if f.endswith(".parquet")]


def _ingested(spark, matches: int) -> tuple[str, object]:
    """Made-up matches of one day, ingested in two steps of which the second repeats the first."""
    root = tempfile.mkdtemp(prefix="run-")
    start = datetime.datetime(2025, 3, 1, 12, 30)
    for step in range(2):
        rows = [(f"NA1_{n}", "s", "p", _match(n, start), "f.csv", start + datetime.timedelta(days=step)) for n in range(matches)]
        rows.append((f"NA1_bad{step}", "s", "p", "{}", "f.csv", start))
        spark.createDataFrame(rows, ingest_stream.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        ingest_stream.run_ingest_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt")
    return f"{root}/out", ingest_stream.StreamOutputs(f"{root}/out")


def test_keys_of_a_day_are_one_file_for_each_batch(spark):
    folder, out = _ingested(spark, 40)
    assert len(_files(out.keys)) == 1
    report = ingest_stream.dedup_report(spark, folder).collect()
    assert len(report) == 40 and all(r.copies_within_horizon == 1 for r in report)


def test_a_commit_is_one_file(spark):
    folder, out = _ingested(spark, 3)
    assert len(_files(out.commits)) == 2
    assert sorted(r.request_id for r in ingest_stream.dead_letters(spark, folder).collect()) == ["NA1_bad0", "NA1_bad1"]


def test_participants_of_a_batch_lie_in_few_files(spark):
    _, out = _ingested(spark, 40)
    # As many as the landing files at most, however many tasks a shuffle has.
    assert len([f for f in _files(out.participants) if spark.read.parquet(f).count()]) == 1


def test_only_keys_of_arriving_matches_are_compared(spark, monkeypatch):
    """Made-up matches of one day; a few of them, and one without an id, arrive again after many others."""
    root = tempfile.mkdtemp(prefix="run-")
    start = datetime.datetime(2025, 3, 1, 12, 30)
    seen = []
    frame = type(spark.range(0))
    drop_duplicates = frame.dropDuplicates

    def compared(df, subset=None):
        if subset == ["match_id"]:
            seen.append(sorted(str(r.match_id) for r in df.select("match_id").collect()))
        return drop_duplicates(df, subset)

    monkeypatch.setattr(frame, "dropDuplicates", compared)
    for step, numbers in enumerate((range(40), (3, 3, 7, 50, None), (7, 50))):
        rows = [(None if n is None else f"NA1_{n}", "s", "p", _match(n or 0, start), "f.csv", start + datetime.timedelta(days=step))
                for n in numbers]
        spark.createDataFrame(rows, ingest_stream.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        ingest_stream.run_ingest_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt")
    assert seen == [[], ["NA1_3", "NA1_7"], ["NA1_50", "NA1_7"]]
    report = {r.match_id: r.copies_within_horizon for r in ingest_stream.dedup_report(spark, f"{root}/out").collect()}
    assert len(report) == 42 and {k: v for k, v in report.items() if v} == {"NA1_3": 2, "NA1_7": 2, "NA1_50": 1}
    assert report[None] == 0


def test_documents_are_not_shuffled_by_match(spark, monkeypatch):
    plans = []
    table = ingest.documents_table

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return table(rows)

    monkeypatch.setattr(ingest, "documents_table", seen)
    _ingested(spark, 3)
    assert plans and all("strategy=broadcast" in p for p in plans)


def test_a_batch_keeps_only_the_fields_that_it_writes(spark, monkeypatch):
    kept = []
    table = ingest.documents_table

    def seen(rows):
        kept.append(rows.schema["doc"].dataType)
        return table(rows)

    monkeypatch.setattr(ingest, "documents_table", seen)
    folder, _ = _ingested(spark, 3)
    assert kept and all(doc.names == ["info"] and len(doc["info"].dataType["participants"].dataType.elementType) == 5 for doc in kept)
    assert ingest_stream.ingested_participants(spark, folder).count() == 3
