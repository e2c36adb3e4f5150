"""Properties of jobs whose output is defined by purpose rather than fixed values."""

from __future__ import annotations

import numpy as np
import pandas as pd

from matchlens.plans import cluster_jobs, collection_jobs, label_jobs, model_jobs
from tests.support import data_dir


def test_small_match_sample(spark):
    d = data_dir("odd")
    ids = pd.read_parquet(f"{d}/match_ids.parquet")
    got = collection_jobs.small_match_sample(spark, d).toPandas()
    players = ids["puuid"].nunique()
    assert got["puuid"].nunique() == int(0.25 * players)
    for puuid, g in got.groupby("puuid"):
        mine = ids[ids.puuid == puuid]
        assert set(g["summoner_id"]) == {mine["summoner_id"].min()}
        latest = sorted(set(mine["match_id"]), key=lambda m: -int(m.split("_")[1]))[:5]
        assert list(g.sort_values("rank")["match_id"]) == latest
    again = collection_jobs.small_match_sample(spark, d).toPandas()
    assert set(again["puuid"]) == set(got["puuid"])


def test_model_study_outputs(spark):
    d = data_dir("sf0.01")
    sweep = model_jobs.k_sweep(spark, d).toPandas()
    assert (sweep.groupby("team_position")["chosen"].sum() == 1).all()
    best = sweep.loc[sweep.groupby("team_position")["score"].idxmax()]
    assert best["chosen"].all()
    ent = model_jobs.assignment_entropy(spark, d).toPandas()
    for _, g in ent.groupby("team_position"):
        g = g.sort_values("rank")
        assert (np.diff(g["entropy"]) <= 1e-12).all()
        assert list(g["rank"]) == list(range(1, len(g) + 1))
    hier = model_jobs.hierarchical_clusters(spark, d).toPandas()
    for role, g in hier.groupby("team_position"):
        k = min(cluster_jobs.ROLE_K[role], len(g))
        assert sorted(set(g["cluster"])) == list(range(k))
    comp = model_jobs.cluster_method_comparison(spark, d).toPandas()
    assert set(comp["method"]) == set(model_jobs.METHODS)
    flow = model_jobs.role_clustering_flow(spark, d).toPandas()
    for _, g in flow.groupby("team_position"):
        sizes = g.groupby("cluster").size()
        assert g["valid"].iloc[0] == bool(sizes.min() >= 3 and sizes.max() / sizes.min() <= 5)
    arche = model_jobs.archetype_labels(spark, d).toPandas()
    clusters = cluster_jobs.assignment(spark, d).toPandas()
    assert len(arche) == len(clusters.groupby(["team_position", "cluster"]))
    profile = cluster_jobs.cluster_feature_profile(spark, d).toPandas().set_index(["team_position", "cluster"])
    for row in arche.itertuples():
        z = profile.loc[(row.team_position, row.cluster)]["z_among_clusters"].fillna(0)
        assert len(row.traits) == min(model_jobs.MAX_TRAITS, (z.abs() >= model_jobs.TRAIT_Z).sum())
        assert row.archetype == (", ".join(row.traits) or "balanced")


def test_preference_jobs(spark):
    d = data_dir("sf0.01")
    top = model_jobs.preference_weighted_clusters(spark, d).toPandas().sort_values("rank")
    assert list(top["rank"]) == [1, 2, 3]
    assert (np.diff(top["score"]) <= 1e-12).all()
    assign = cluster_jobs.assignment(spark, d).toPandas()
    mid = assign[assign.team_position == model_jobs.DEFAULT_PREFERENCE_ROLE]
    for c, members in zip(top["cluster"], top["members"]):
        assert list(members) == sorted(mid[mid.cluster == c]["champion_name"])
    picks = model_jobs.preference_level_recommendation(spark, d).toPandas()
    assert 0 < len(picks) <= 5
    assert (picks.groupby("cluster").size() <= 3).all()
    assert picks.sort_values("rank")["distance"].is_monotonic_increasing


def test_label_generation_round_trip(spark):
    d = data_dir("sf0.01")
    labels = label_jobs.label_generation_job(spark, d).toPandas()
    kept = label_jobs.label_batch_budget(spark, d).toPandas()
    kept = kept[kept["kept"]]
    assert set(zip(labels["kind"], labels["role"], labels["id"])) == set(
        zip(kept["kind"], kept["team_position"], kept["item_id"]))
    assert (labels["tags"].apply(len) <= 7).all() and (labels["description"] != "").all()
