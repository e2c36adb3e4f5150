"""Feature matrix, clustering and similarity jobs against brute-force NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from matchlens.plans import (
    cluster_jobs,
    feature_jobs,
    model_jobs,
    player_jobs,
    similarity_jobs,
)
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _matrix(spark, folder):
    m = feature_jobs.role_feature_matrix(spark, folder).toPandas()
    return {role: g.pivot(index="champion_name", columns="feature", values="scaled_value")
            [feature_jobs.FEATURES].sort_index() for role, g in m.groupby("team_position")}


def test_feature_matrix_is_standardized(spark, folder):
    m = feature_jobs.role_feature_matrix(spark, folder).toPandas()
    assert set(m["feature"]) == set(feature_jobs.FEATURES) and len(feature_jobs.FEATURES) == 23
    for _, g in m.groupby(["team_position", "feature"]):
        if g["value"].std(ddof=0) > 0:
            assert abs(g["scaled_value"].mean()) < 1e-9
            assert abs(g["scaled_value"].std(ddof=0) - 1) < 1e-9
        else:
            assert (g["scaled_value"] == 0).all()


def test_kmeans_assignment_is_a_fixed_point(spark, folder):
    x = _matrix(spark, folder)
    out = cluster_jobs.role_clustering_job(spark, folder).toPandas()
    for role, g in out.groupby("team_position"):
        pts = x[role].loc[g["champion_name"]].to_numpy()
        labels = g["cluster"].to_numpy()
        k = min(cluster_jobs.ROLE_K[role], len(pts))
        assert sorted(set(labels)) == list(range(k))
        centres = np.array([pts[labels == c].mean(axis=0) for c in range(k)])
        d = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2)
        own = d[np.arange(len(pts)), labels]
        assert (own <= d.min(axis=1) + 1e-9).all()
        assert np.allclose(np.linalg.norm(pts - centres[labels], axis=1), g["distance"])
        for s, w in zip(g["strengths"], g["weaknesses"]):
            sv = [p["value"] for p in s]
            wv = [p["value"] for p in w]
            assert len(s) == 10 and sv == sorted(sv, reverse=True) and wv == sorted(wv)


def test_cluster_reports_agree_with_numpy(spark, folder):
    x = _matrix(spark, folder)
    assign = cluster_jobs.assignment(spark, folder).toPandas()
    val = cluster_jobs.cluster_validation(spark, folder).toPandas()
    reps = cluster_jobs.cluster_representatives(spark, folder).toPandas()
    close = cluster_jobs.closest_clusters(spark, folder).toPandas()
    for role, g in assign.groupby("team_position"):
        pts = x[role].loc[g["champion_name"]].to_numpy()
        labels = g["cluster"].to_numpy()
        k = labels.max() + 1
        centres = np.array([pts[labels == c].mean(axis=0) for c in range(k)])
        b = sum((labels == c).sum() * ((centres[c] - pts.mean(axis=0)) ** 2).sum()
                for c in range(k))
        w = ((pts - centres[labels]) ** 2).sum()
        ch = (b / (k - 1)) / (w / (len(pts) - k))
        v = val[val.team_position == role]
        assert np.allclose(v["calinski_harabasz"], ch)
        assert sorted(v["size"]) == sorted(np.bincount(labels))
        score = ((pts - centres[labels]) ** 2).sum(axis=1)
        for c in range(k):
            names = g["champion_name"].to_numpy()[labels == c]
            order = sorted(zip(np.round(score[labels == c], 10), names))[:3]
            got = reps[(reps.team_position == role) & (reps.cluster == c)].sort_values("rank")
            assert list(got["champion_name"]) == [n for _, n in order]
        dist = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        pairs = [dist[i, j] for i in range(k) for j in range(i + 1, k)]
        got = close[close.team_position == role]
        assert np.allclose(got["min_separation"], min(pairs))
        assert np.allclose(got["mean_separation"], np.mean(pairs))


def test_similar_champions_brute_force(spark, folder):
    from matchlens.plans.aggregation_jobs import champion_role_aggregation
    agg = champion_role_aggregation(spark, folder).toPandas()
    top = feature_jobs.feature_variance_topk(spark, folder).toPandas()
    got = feature_jobs.similar_champions(spark, folder).toPandas()
    for role, g in agg.groupby("team_position"):
        feats = list(top[top.team_position == role].sort_values("rank")["feature"])
        x = g.set_index("champion_name")[feats].astype(float).fillna(0.0).sort_index()
        v = x.to_numpy()
        nrm = np.linalg.norm(v, axis=1) + 1e-12
        sim = (v @ v.T) / np.outer(nrm, nrm)
        names = list(x.index)
        for i, n in enumerate(names[:10]):
            others = sorted(((-round(sim[i, j], 10), names[j]) for j in range(len(names))
                             if j != i))[:5]
            mine = got[(got.team_position == role) & (got.champion_name == n)].sort_values("rank")
            assert list(mine["similar_champion"]) == [m for _, m in others]
            assert np.allclose(mine["similarity"], [sim[i, names.index(m)] for _, m in others])


def test_dbscan_core_points_and_noise(spark, folder):
    x = _matrix(spark, folder)
    out = model_jobs.dbscan_clusters(spark, folder).toPandas()
    for role, g in out.groupby("team_position"):
        pts = x[role].loc[g["champion_name"]].to_numpy()
        n = len(pts)
        m = max(3, n // 20)
        d = np.linalg.norm(pts[:, None] - pts[None], axis=2)
        eps = np.percentile(np.sort(d, axis=1)[:, m - 1], 90)
        core = (d <= eps).sum(axis=1) >= m
        assert (g["is_core"].to_numpy() == core).all()
        labels = g["cluster"].to_numpy()
        near_core = ((d <= eps) & core[None, :]).any(axis=1)
        assert ((labels == -1) == ~near_core).all()


def test_gmm_probabilities_sum_to_one(spark, folder):
    g = model_jobs.gmm_clusters(spark, folder).toPandas()
    sums = g["probabilities"].apply(lambda p: float(np.sum(p)))
    assert np.allclose(sums, 1.0)
    assert (g["cluster"] == g["probabilities"].apply(lambda p: int(np.argmax(p)))).all()


def test_pca_ratios(spark, folder):
    p = feature_jobs.pca_variance(spark, folder).toPandas()
    for _, g in p.groupby("team_position"):
        g = g.sort_values("component")
        assert abs(g["explained_variance_ratio"].sum() - 1) < 1e-9
        assert (np.diff(g["explained_variance_ratio"]) <= 1e-12).all()
        first = g[g["cumulative_ratio"] >= 0.8]["component"].min()
        assert list(g["needed_for_80"]) == list(g["component"] <= first)


def test_approx_similar_players_recall(spark):
    folder = data_dir("sf0.1")
    prof = player_jobs.standardized_profiles(spark, folder).toPandas()
    got = similarity_jobs.approx_similar_players(spark, folder).toPandas()
    hits = total = 0
    for role, g in prof.groupby("team_position"):
        v = np.array([np.asarray(x, dtype=float) for x in g["vec"]])
        keep = np.linalg.norm(v, axis=1) > 0
        g, v = g[keep].reset_index(drop=True), v[keep]
        u = v / np.linalg.norm(v, axis=1)[:, None]
        sim = u @ u.T
        keys = list(zip(g["puuid"], g["champion_name"]))
        mine = got[got.team_position == role]
        by_profile = {k: set(zip(d["other_puuid"], d["other_champion"]))
                      for k, d in mine.groupby(["puuid", "champion_name"])}
        for i, key in enumerate(keys):
            order = sorted((-sim[i, j], keys[j]) for j in range(len(keys)) if j != i)[:10]
            exact = {k for _, k in order}
            hits += len(exact & by_profile.get(key, set()))
            total += len(exact)
    assert total > 0 and hits / total >= 0.9
    pd.testing.assert_series_equal(got["rank"].groupby(
        [got.team_position, got.puuid, got.champion_name]).max().clip(upper=10),
        got["rank"].groupby([got.team_position, got.puuid, got.champion_name]).count(),
        check_names=False, check_dtype=False)


def test_neighbours_share_a_bucket_however_many_bits_it_has():
    rng = np.random.default_rng(6)
    planes = similarity_jobs._hyperplanes(24, 7)
    one, across = rng.standard_normal((2, 500, 24))
    one /= np.linalg.norm(one, axis=1)[:, None]
    across -= (across * one).sum(1)[:, None] * one
    across /= np.linalg.norm(across, axis=1)[:, None]
    other = np.cos(np.radians(30)) * one + np.sin(np.radians(30)) * across
    equal = ((one @ planes.T >= 0) == (other @ planes.T >= 0)).reshape(500, -1, similarity_jobs.MAX_BITS)
    for bits in (8, 12, 15, 20):
        bands = similarity_jobs.bands_for(bits)
        assert equal[:, :bands, :bits].all(2).any(1).mean() >= 0.9


def test_similar_profiles_with_a_hot_bucket(spark):
    # Made-up profiles: a third are near copies of one vector, the rest random.
    rng = np.random.default_rng(3)
    hot = rng.standard_normal(8) + rng.standard_normal((500, 8)) * 0.01
    rest = rng.standard_normal((1000, 8))
    vecs = np.vstack([hot, rest])
    rows = [("TOP", f"p{i}", "C", [float(v) for v in vecs[i]]) for i in range(len(vecs))]
    prof = spark.createDataFrame(rows, "team_position string, puuid string, "
                                       "champion_name string, vec array<double>")
    got = similarity_jobs.similar_profiles(prof, 8, k=10).toPandas()
    u = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    sim = u @ u.T
    np.fill_diagonal(sim, -np.inf)
    exact = {f"p{i}": {f"p{j}" for j in np.argsort(-sim[i])[:10]} for i in range(len(vecs))}
    found = got.groupby("puuid")["other_puuid"].apply(set).to_dict()
    recall = np.mean([len(exact[p] & found.get(p, set())) / 10 for p in exact])
    assert recall >= 0.9
    pairs = got.merge(pd.DataFrame({"puuid": [f"p{i}" for i in range(len(vecs))], "i": range(len(vecs))}))
    pairs = pairs.merge(pd.DataFrame({"other_puuid": [f"p{i}" for i in range(len(vecs))],
                                      "j": range(len(vecs))}))
    assert np.allclose(pairs["similarity"], sim[pairs["i"], pairs["j"]])
