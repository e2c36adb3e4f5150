"""Reports that have no reference SQL, against their sources and exact counts."""

from __future__ import annotations

import pandas as pd
import pytest

from matchlens.plans import ingest_jobs, meta_jobs, player_jobs, report_jobs
from matchlens.plans.repository_jobs import PATCH_TABLES
from tests.support import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_players_of_seven_days_count_once(spark, folder):
    d = data_dir(folder)
    rows = pd.concat([ingest_jobs.participants(spark, d, patch=patch, table=table).selectExpr(
        "to_date(game_creation) AS day", "champion_name", "team_position", "puuid").toPandas()
        for patch, table in PATCH_TABLES.items()]).dropna(subset=["day"])
    rows["day"] = pd.to_datetime(rows["day"])
    expected = {}
    for day in rows["day"].unique():
        recent = rows[(rows["day"] <= day) & (rows["day"] > day - pd.Timedelta(days=7))]
        for key, group in recent.groupby(["champion_name", "team_position"], dropna=False):
            expected[day.date(), *key] = (len(group), group["puuid"].nunique())
    found = {(r.day, r.champion_name, r.team_position): (r.games, r.players)
             for r in meta_jobs.rolling_active_players(spark, d).collect()}
    assert found.keys() == expected.keys()
    for key, (games, players) in expected.items():
        assert found[key][0] == games
        assert abs(found[key][1] - players) <= max(3, 0.05 * players)


def test_recommendation_report_follows_its_sources(spark):
    d = data_dir("sf0.01")
    rows = report_jobs.player_recommendation_report(spark, d).toPandas()
    assert not rows.duplicated(["puuid", "team_position", "section", "rank"]).any()
    best = player_jobs.representative_champion(spark, d).toPandas()
    allowed = set(zip(best.puuid, best.team_position, best.champion_name))
    assert set(zip(rows.puuid, rows.team_position, rows.main_champion)) <= allowed
    played = ingest_jobs.match_ingest(spark, d).groupBy("puuid", "team_position", "champion_name").count().toPandas()
    games = {(r.puuid, r.team_position, r.champion_name): r["count"] for _, r in played.iterrows()}
    for _, r in rows.iterrows():
        assert r.player_games == games.get((r.puuid, r.team_position, r.champion_name), 0)
        assert r.champion_name != r.main_champion and r.description is not None
    together = player_jobs.co_play_recommendation(spark, d).toPandas()
    source = {(r.team_position, r.champion_name, r["rank"]): r.also_played for _, r in together.iterrows()}
    same = rows[rows.section == "same_mains"]
    assert len(same)
    for _, r in same.iterrows():
        assert source[r.team_position, r.main_champion, r["rank"]] == r.champion_name


def test_picks_of_all_opponents_are_not_shuffled(spark):
    plan = report_jobs.pool_counter_picks(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line and "puuid" in line]
