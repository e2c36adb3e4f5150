"""Positions on sampled ranges, text after a document, and input that arrives during a session."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from matchlens.operators import ingest, labels
from matchlens.plans import feature_jobs
from matchlens.plans.aggregation_jobs import champion_role_aggregation, item_tags, role_top_champions
from matchlens.plans.collection_jobs import global_position
from matchlens.plans.ingest_jobs import match_ingest, match_teams, raw_row_triage
from matchlens.plans.quality_jobs import match_quality_summary
from matchlens.sources import silver
from tests.support import data_dir


def test_positions_are_gapless_when_ranges_are_sampled(spark):
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        ids = spark.range(1_000_000).select(F.xxhash64("id").alias("k"))
        got = global_position(ids, ["k"]).agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    finally:
        spark.conf.set(name, before)
    assert tuple(got) == (1, 1_000_000, 1_000_000)


def test_text_after_a_document_is_malformed(spark):
    # Made-up documents, some deliberately followed by other text.
    good = '{"metadata":{"matchId":"NA1_1"},"info":{"queueId":420,"participants":[{"puuid":"a"}]}}'
    texts = [good, f" {good}\n", good + " x", good + good, good + "] x", good + "} x", good + ",",
             good + ',"a":1', good + ',{"a":1}', good.replace('"', "'"), good.replace("420", "NaN"), f"[{good}]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    status = ingest.structural_status(F.col("text"), ingest.parse_match(F.col("text")))
    assert [r.s for r in rows.orderBy("n").select(status.alias("s")).collect()] == ["parsed"] * 2 + ["malformed"] * 10


def test_answer_lines_with_more_text_are_skipped(spark):
    # Made-up answers of a labelling model.
    lines = ['{"id":"A__TOP","description":"d","tags":["x"]}', '{"id":"B__TOP"},', '{"id":"C__TOP"} ok', ' {"id":"D__TOP"} ',
             '{"id":"E__TOP"},"a":1', "{'id':'F__TOP'}", '{"id":"G__TOP"},{"id":"H__TOP"}']
    answers = spark.createDataFrame([("entity", "TOP", 1, None, "\n".join(lines))],
                                    "kind string, role string, response_id long, received_at timestamp, response_text string")
    assert {r.id for r in labels.parse_lines(answers).collect()} == {"A__TOP", "D__TOP"}


def test_appended_files_show_up_in_the_same_session(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/match_batches.parquet")
    cut = rows.select(F.expr("percentile(xxhash64(match_id), 0.5)")).first()[0]
    rows.where(F.xxhash64("match_id") < cut).write.parquet(f"{folder}/match_batches.parquet")
    first = match_ingest(spark, folder).count()
    rows.where(F.xxhash64("match_id") >= cut).write.mode("append").parquet(f"{folder}/match_batches.parquet")
    assert first < match_ingest(spark, folder).count() == match_ingest(spark, data_dir("sf0.001")).count()


def test_top_champions_of_each_role(spark):
    rows = champion_role_aggregation(spark, data_dir("sf0.01")).collect()
    want = set()
    for role in {r.team_position for r in rows}:
        own = sorted((r for r in rows if r.team_position == role and r.total_games_played_in_role >= 5),
                     key=lambda r: (-r.total_games_played_in_role, r.champion_name, r.champion_id))
        want |= {(role, k + 1, r.champion_name, r.total_games_played_in_role, r.win_rate) for k, r in enumerate(own[:3])}
    assert {tuple(r) for r in role_top_champions(spark, data_dir("sf0.01")).collect()} == want


def test_an_added_file_is_the_only_one_parsed(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = f"{folder}/match_batches.parquet"
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/match_batches.parquet")
    order = F.xxhash64("match_id", "batch_file") % 3
    rows.where(order != 0).repartition(2).write.parquet(path)
    match_ingest(spark, folder)
    before = {r.row_id for r in silver.parsed_rows(spark, folder, "match_batches").select("row_id").collect()}
    rows.where(order == 0).coalesce(1).write.mode("append").parquet(path)
    grown = match_ingest(spark, folder)
    after = silver.parsed_rows(spark, folder, "match_batches").select("row_id", "part", "match_id", "batch_file").cache()
    assert before < {r.row_id for r in after.collect()} and after.count() == rows.count()
    added = after.where(~F.col("row_id").isin(list(before)))
    assert added.select("part").distinct().count() == 1 and added.count() == rows.where(order == 0).count()
    whole = match_ingest(spark, data_dir("sf0.001"))
    assert grown.exceptAll(whole).isEmpty() and whole.exceptAll(grown).isEmpty()


def test_empty_batches_give_empty_results(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("match_batches", "item_catalog"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (table.limit(0) if name == "match_batches" else table).write.parquet(f"{folder}/{name}.parquet")
    assert tuple(match_quality_summary(spark, folder).first()) == (0,) * 7
    for job in (match_ingest, match_teams, raw_row_triage, champion_role_aggregation):
        assert job(spark, folder).count() == 0


def test_a_changed_item_catalogue_is_noticed(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    items = spark.read.parquet(f"{data_dir('sf0.001')}/item_catalog.parquet")
    items.where("item_id % 2 = 0").write.parquet(f"{folder}/item_catalog.parquet")
    before = item_tags(spark, folder)
    # A made-up item with a tag of its own.
    new = items.where("builds_into IS NULL OR size(builds_into) = 0").limit(1).withColumn(
        "item_id", F.lit(99_999)).withColumn("tags", F.array(F.lit("BrandNew")))
    new.write.mode("append").parquet(f"{folder}/item_catalog.parquet")
    assert set(item_tags(spark, folder)) - set(before) == {"brand_new"}


def test_constant_features_and_single_champions(spark):
    first, second, third = feature_jobs.FEATURES[:3]
    # Means of 0.1 are not exact, which leaves the constant feature a tiny deviation.
    matrix = spark.createDataFrame([("TOP", f"c{k}", feature, value) for k in range(11) for feature, value in
                                    ((first, 0.1), (second, k * 0.1), (third, 2.0 * k))],
                                   "team_position string, champion_name string, feature string, value double")
    pruned = {r.feature: (r.kept, r.correlated_with) for r in feature_jobs.pruned_features(matrix).collect()}
    assert pruned == {first: (True, None), second: (True, None), third: (False, second)}
    single = spark.createDataFrame([("TOP", [1.0, 2.0, 3.0])], "team_position string, vec array<double>")
    assert [tuple(r) for r in feature_jobs.explained_variance(single, 3).collect()] == [("TOP", 1, 0.0, 0.0, True)]


def test_stored_documents_are_not_shuffled_by_file(spark):
    rows = silver.parsed_rows(spark, data_dir("sf0.001"), "match_batches")
    assert "strategy=broadcast" in rows._jdf.queryExecution().optimizedPlan().toString()
