"""Writers: partitioned outputs, refusal to replace, clear failure for an empty role."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlens.operators import aggregate
from matchlens.plans import aggregation_jobs, collection_jobs, ingest_jobs, player_jobs
from matchlens.sources import batch_files
from matchlens.sources.tables import read_table
from tests.support import data_dir


def test_aggregation_outputs_partitioned_by_patch_granularity_role(spark):
    d = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    aggregation_jobs.write_aggregation_outputs(spark, d, out)
    roles = spark.read.parquet(f"{out}/champion_x_role")
    assert {r[0] for r in roles.select("role").distinct().collect()} == set(aggregate.ROLES)
    assert roles.filter(F.col("role") == "TOP").count() == (
        aggregation_jobs.champion_role_aggregation(spark, d)
        .filter(F.col("team_position") == "TOP").count())
    assert spark.read.parquet(f"{out}/matchups").select("granularity").first()[0] == "matchups"
    top = aggregation_jobs.read_aggregation(spark, out, "champion_x_role_x_user", "TOP", "15.6")
    assert top.count() > 0 and {r[0] for r in top.select("team_position").distinct().collect()} == {
        "TOP"}
    with pytest.raises(Exception):
        aggregation_jobs.write_aggregation_outputs(spark, d, out)


def test_missing_role_fails_clearly():
    with pytest.raises(ValueError, match="UTILITY"):
        aggregate.require_roles({"TOP": 3, "JUNGLE": 1, "MIDDLE": 2, "BOTTOM": 5})


def test_item_lookup_json_object(spark):
    d = data_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="run-") + "/lookup"
    aggregation_jobs.write_item_tag_lookup(spark, d, path)
    text = "".join(r[0] for r in spark.read.text(path).collect())
    obj = json.loads(text)
    assert obj["0"] == []
    assert len(obj) == aggregation_jobs.item_tag_lookup(spark, d).count()
    back = {r.item_id: r.tags for r in aggregation_jobs.read_item_tag_lookup(spark, path).collect()}
    assert back == {r.item_id: r.tags for r in aggregation_jobs.item_tag_lookup(spark, d).collect()}


def test_batch_files_and_counter_matrices(spark):
    d = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    collection_jobs.write_batch_files(spark, d, f"{out}/batches")
    files = batch_files.read_batch_csv(spark, f"{out}/batches")
    want = collection_jobs.batch_file_rollover(spark, d).select("match_id", "file_name")
    assert sorted(map(tuple, files.select("match_id", "batch_file").collect())) == sorted(map(tuple, want.collect()))
    player_jobs.write_counter_matrices(spark, d, f"{out}/counters")
    top = spark.read.option("header", True).csv(f"{out}/counters/TOP/win_rate")
    assert "name_role" in top.columns and top.count() > 0


def test_recommendation_payloads_are_json(spark):
    d = data_dir("sf0.01")
    p = player_jobs.recommendation_payloads(spark, d)
    row = p.first()
    obj = json.loads(row.payload)
    assert obj["puuid"] == row.puuid and obj["recommendations"]
    assert {"description", "cluster"} <= set(obj["recommendations"][0])


def test_counter_matrix_rows_hold_every_cell_once(spark):
    d = data_dir("sf0.001")
    cells, lists = {}, {}
    for r in player_jobs.counter_matrix_rows(spark, d).collect():
        assert len(r.opponents) == len(r.win_rates) == len(r.game_counts)
        assert lists.setdefault(r.team_position, r.opponents) == r.opponents == sorted(r.opponents)
        for opponent, rate, games in zip(r.opponents, r.win_rates, r.game_counts):
            assert (rate is None) == (games is None)
            if games:
                cells[r.name_role, opponent] = (rate, games)
    stats = player_jobs.counter_stats_job(spark, d).dropna(subset=["name_role", "opp_champion_name"]).collect()
    assert cells == {(r.name_role, r.opp_champion_name): (r.win_rate, r.number_of_games) for r in stats}


def test_rerun_of_one_patch_leaves_others(spark):
    d = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    # A made-up row stands for the tables of an earlier patch.
    spark.sql("SELECT 'Older' AS champion_name, '15.5' AS patch, 'champion_x_role' AS granularity, 'TOP' AS role"
              ).write.partitionBy("patch", "granularity", "role").parquet(f"{out}/champion_x_role")
    for _ in range(2):
        aggregation_jobs.write_aggregation_outputs(spark, d, out, mode="overwrite")
    older = spark.read.parquet(f"{out}/champion_x_role/patch=15.5")
    assert [r.champion_name for r in older.collect()] == ["Older"]
    assert aggregation_jobs.read_aggregation(spark, out, "champion_x_role", patch="15.6").count() == (
        aggregation_jobs.champion_role_aggregation(spark, d).count())


def test_rewritten_batches_keep_their_file_names(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-") + "/snake"
    ingest_jobs.write_snake_case_batches(spark, d, out)
    names = {r[0] for r in read_table(spark, d, "match_batches").select("batch_file").distinct().collect()}
    assert {f for f in os.listdir(out) if not f.startswith(".")} == names
    columns = ["batch_file", "match_id", "match_data"]
    back = batch_files.read_batch_csv(spark, out).select(columns)
    want = ingest_jobs.snake_case_batch_rewrite(spark, d).select(columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))


def test_named_files_appear_together_or_not_at_all(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([("a b%1=é.csv", 'say "hi",\nthere'), ("b.csv", None), ("b.csv", "x")], "name string, text string")
    batch_files.write_named_files(rows, "name", f"{folder}/out")
    assert {f for f in os.listdir(f"{folder}/out") if not f.startswith(".")} == {"a b%1=é.csv", "b.csv"}
    with open(f"{folder}/out/a b%1=é.csv") as file:
        assert file.read() == '"text"\n"say ""hi"",\nthere"\n'
    with pytest.raises(FileExistsError):
        batch_files.write_named_files(rows, "name", f"{folder}/out")
    for wrong in ("../b.csv", "a:b.csv", "", None):
        with pytest.raises(Exception, match="not a file name"):
            batch_files.write_named_files(rows.limit(1).union(spark.createDataFrame([(wrong, "x")], rows.schema)), "name", f"{folder}/bad")
    assert not os.path.exists(f"{folder}/bad")
    batch_files.write_named_files(rows.limit(0), "name", f"{folder}/none")
    assert os.listdir(f"{folder}/none") == []


def test_documents_are_renamed_a_few_at_a_time(spark):
    plan = ingest_jobs.snake_case_batch_rewrite(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
