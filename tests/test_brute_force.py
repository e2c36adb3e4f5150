"""Jobs without a SQL form, checked against independent Python versions."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from matchlens.plans import (
    cluster_jobs,
    feature_jobs,
    ingest_jobs,
    label_jobs,
    player_jobs,
    quality_jobs,
)
from matchlens.sources.match_schema import snake_case
from tests.support import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_label_lines(spark, folder):
    d = data_dir(folder)
    best = {}
    for r in _table(d, "label_responses").itertuples():
        if r.kind not in ("entity", "cluster"):
            continue
        for n, line in enumerate(r.response_text.split("\n")):
            try:
                obj = json.loads(line.strip())
            except ValueError:
                continue
            if not isinstance(obj, dict) or not isinstance(obj.get("id"), str) or not obj["id"]:
                continue
            desc = obj.get("description") if isinstance(obj.get("description"), str) else ""
            tags = obj.get("tags") if isinstance(obj.get("tags"), list) else []
            tags = [t for t in tags if isinstance(t, str)][:7]
            key = (r.kind, r.role, obj["id"])
            order = (r.received_at, r.response_id, n)
            if key not in best or order > best[key][0]:
                best[key] = (order, desc, tags, r.response_id)
    got = {(x.kind, x.role, x.id): x for x in label_jobs.parse_label_lines(spark, d).collect()}
    assert set(got) == set(best)
    for k, (_, desc, tags, rid) in best.items():
        assert (got[k].description, got[k].tags, got[k].response_id) == (desc, tags, rid)
        if k[0] == "entity" and "__" in k[2]:
            assert got[k].champion_key == k[2].split("__")[0]
        if k[0] == "cluster":
            m = re.search(r"\d+", k[2])
            assert got[k].cluster == (int(m.group()) if m else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_champion_name_resolution(spark, folder):
    d = data_dir(folder)
    cat = _table(d, "champion_catalog")

    def norm(s):
        return re.sub(r"\s+", " ", s.strip()).lower()

    names = sorted((norm(n), k) for n, k in zip(cat["display_name"], cat["champion_key"]))
    got = {r.candidate: r for r in label_jobs.champion_name_resolution(spark, d).collect()}
    cands = {c for c in _table(d, "label_responses")["candidate"] if c is not None}
    assert set(got) == cands
    for c in cands:
        n = norm(c)
        exact = [k for nm, k in names if nm == n]
        prefix = [k for nm, k in names if nm.startswith(n)]
        if exact:
            want = (exact[0], "exact", 100.0)
        elif len(prefix) == 1:
            want = (prefix[0], "prefix", 100.0)
        else:
            scored = sorted((-(100 * (1 - _edit_distance(n, nm) / max(len(n), len(nm), 1))), k)
                            for nm, k in names)
            sim, key = -scored[0][0], scored[0][1]
            want = (key, "fuzzy", sim) if sim >= 80 else (None, "none", sim)
        r = got[c]
        assert (r.champion_key, r.match_type) == want[:2]
        assert abs(r.similarity - want[2]) < 1e-9


def test_champion_alias_map(spark):
    d = data_dir("sf0.01")
    got = {r.champion_id: r for r in label_jobs.champion_alias_map(spark, d).collect()}
    for r in _table(d, "champion_catalog").itertuples():
        folded = "".join(c for c in unicodedata.normalize("NFD", r.display_name)
                         if not unicodedata.combining(c))
        pieces = [p for p in re.split(r"[^A-Za-z0-9]+", folded) if p]
        compact = "".join(p[0].upper() + p[1:] for p in pieces)
        assert got[r.champion_id].compact_name == compact
        assert got[r.champion_id].key_matches == (compact == r.champion_key)


def test_snake_case_batch_rewrite(spark):
    d = data_dir("odd")

    def rename(v):
        if isinstance(v, dict):
            return {snake_case(k): rename(x) for k, x in v.items()}
        if isinstance(v, list):
            return [rename(x) for x in v]
        return v

    raw = _table(d, "match_batches")
    got = ingest_jobs.snake_case_batch_rewrite(spark, d).toPandas()
    assert len(got) == len(raw)
    want = []
    for t in raw["match_data"]:
        if t is None or not t.strip() or re.search(r"Patch Error: Patch \d+(\.\d+)?", t):
            want.append(None)
            continue
        try:
            want.append(rename(json.loads(t)))
        except ValueError:
            want.append(None)
    have = [None if t is None else json.loads(t) for t in got["match_data"]]
    key = list(zip(raw["match_id"], raw["batch_file"], raw["ingested_at"]))
    got_key = list(zip(got["match_id"], got["batch_file"], got["ingested_at"]))
    assert sorted(zip(key, map(json.dumps, want)), key=str) == sorted(
        zip(got_key, map(json.dumps, have)), key=str)


def test_approx_distinct_players_error(spark):
    d = data_dir("sf0.1")
    exact = duck(d, ingest_jobs.ACCEPTED_MATCHES_SQL + """
        SELECT champion_name, team_position, count(DISTINCT puuid) AS exact, count(*) AS games
        FROM participants GROUP BY ALL""")
    from matchlens.plans import aggregation_jobs
    got = aggregation_jobs.approx_distinct_players(spark, d).toPandas()
    m = got.merge(exact, on=["champion_name", "team_position"])
    assert len(m) == len(exact) == len(got)
    assert (m["games_x"] == m["games_y"]).all()
    allowed = np.maximum(0.05 * m["exact"], 3)
    assert ((m["players"] - m["exact"]).abs() <= allowed).all()


def test_counter_pick_alternatives(spark):
    d = data_dir("sf0.1")
    cells = duck(d, player_jobs.MATCHUP_STATS_SQL)
    cells = cells[cells["number_of_games"] >= 10]
    got = player_jobs.counter_pick_alternatives(spark, d).toPandas()
    for role, g in cells.groupby("team_position"):
        z = {}
        for champ, row in g.groupby("champion_name"):
            sd = row["win_rate"].std(ddof=1)
            for opp, wr in zip(row["opp_champion_name"], row["win_rate"]):
                z[(champ, opp)] = (wr - row["win_rate"].mean()) / sd if sd and sd > 0 else None
        names = sorted(set(g["champion_name"]) | set(g["opp_champion_name"]))
        vec = {a: np.array([z.get((a, b)) if z.get((a, b)) is not None
                            else (z.get((b, a)) if z.get((b, a)) is not None else 0.0)
                            for b in names], dtype=float) for a in names}
        for a in names:
            dist = []
            for b in names:
                if b == a:
                    continue
                na, nb = np.linalg.norm(vec[a]), np.linalg.norm(vec[b])
                dd = 1.0 if na == 0 or nb == 0 else 1 - vec[a] @ vec[b] / (na * nb)
                dist.append((-round(dd, 10), b))
            want = [b for _, b in sorted(dist)[:3]]
            mine = got[(got.team_position == role) & (got.champion_name == a)].sort_values("rank")
            assert list(mine["alternative"]) == want


def test_cluster_profile_factors_and_consistency(spark):
    d = data_dir("sf0.01")
    m = feature_jobs.role_feature_matrix(spark, d).toPandas()
    a = cluster_jobs.assignment(spark, d).toPandas()
    prof = cluster_jobs.cluster_feature_profile(spark, d).toPandas()
    facts = cluster_jobs.defining_factors(spark, d).toPandas()
    cons = cluster_jobs.cluster_feature_consistency(spark, d).toPandas()
    j = m.merge(a, on=["team_position", "champion_name"])
    for (role, feat), g in j.groupby(["team_position", "feature"]):
        cen = g.groupby("cluster")["scaled_value"].mean()
        means = g.groupby("cluster")["value"].mean()
        role_mean = g["value"].mean()
        sd = cen.std(ddof=1) if len(cen) > 1 else float("nan")
        p = prof[(prof.team_position == role) & (prof.feature == feat)].set_index("cluster")
        for c in cen.index:
            driver = cen[c] - cen.mean()
            assert abs(p.loc[c, "centre"] - cen[c]) < 1e-9
            assert abs(p.loc[c, "driver"] - driver) < 1e-9
            assert abs(p.loc[c, "importance"] - (cen.max() - cen.min())) < 1e-9
            if sd and sd > 0:
                assert abs(p.loc[c, "z_among_clusters"] - driver / sd) < 1e-9
            else:
                assert pd.isna(p.loc[c, "z_among_clusters"])
            if role_mean != 0:
                want = 100 * (means[c] - role_mean) / abs(role_mean)
                assert abs(p.loc[c, "pct_diff"] - want) < 1e-6
        cvs = []
        for c, gc in g.groupby("cluster"):
            if len(gc) >= 2 and gc["value"].mean() != 0:
                cvs.append(gc["value"].std(ddof=1) / abs(gc["value"].mean()))
        row = cons[(cons.team_position == role) & (cons.feature == feat)].iloc[0]
        assert row["clusters_used"] == len(cvs)
        if cvs:
            assert abs(row["mean_cv"] - np.mean(cvs)) < 1e-9
            assert row["problematic"] == (np.mean(cvs) > 0.5)
    for (role, c), g in prof.groupby(["team_position", "cluster"]):
        top = sorted(zip(-g["centre"].abs().round(10), g["feature"]))[:3]
        mine = facts[(facts.team_position == role) & (facts.cluster == c)].sort_values("rank")
        assert list(mine["feature"]) == [f for _, f in top]


def test_correlation_prune(spark):
    d = data_dir("sf0.01")
    m = feature_jobs.role_feature_matrix(spark, d).toPandas()
    got = feature_jobs.correlation_prune(spark, d).toPandas()
    for role, g in m.groupby("team_position"):
        x = g.pivot(index="champion_name", columns="feature", values="value")[feature_jobs.FEATURES]
        r = got[got.team_position == role].set_index("feature")
        for j, f in enumerate(feature_jobs.FEATURES):
            corrs = []
            for e in feature_jobs.FEATURES[:j]:
                if x[e].std() > 0 and x[f].std() > 0:
                    corrs.append((e, abs(np.corrcoef(x[e], x[f])[0, 1])))
            high = [e for e, c in corrs if c > 0.95]
            assert r.loc[f, "kept"] == (not high)
            assert r.loc[f, "correlated_with"] == (high[0] if high else None)
            if corrs:
                assert abs(r.loc[f, "max_abs_corr"] - max(c for _, c in corrs)) < 1e-9


def test_match_schema_discovery_counts(spark):
    d = data_dir("sf0.01")
    got = {(r.key_path, r.value_type): (r.documents, r.occurrences)
           for r in quality_jobs.match_schema_discovery(spark, d).collect()}
    accepted = duck(d, ingest_jobs.ACCEPTED_MATCHES_SQL + "SELECT doc::VARCHAR AS t FROM accepted")
    assert got[("info.participants", "array")][0] == len(accepted)
    n_part = sum(len(json.loads(t)["info"]["participants"]) for t in accepted["t"])
    assert got[("info.participants[].championName", "string")][1] == n_part
    assert got[("info.participants[]", "object")][1] == n_part
    kp = sum(1 for t in accepted["t"] for p in json.loads(t)["info"]["participants"]
             if isinstance((p.get("challenges") or {}).get("killParticipation"), float))
    assert got[("info.participants[].challenges.killParticipation", "number")][1] == kp


def test_label_items_and_budget(spark):
    d = data_dir("sf0.01")
    items = label_jobs.label_prompt_items(spark, d).toPandas()
    for p, t in zip(items["payload"], items["tokens"]):
        obj = json.loads(p)
        assert set(obj) == {"id", "strengths", "weaknesses"} and len(obj["strengths"]) == 10
        assert t == -(-len(json.dumps(obj, separators=(",", ":"))) // 4)
    budget = label_jobs.label_batch_budget(spark, d).toPandas()
    assert_same_rows(budget[["team_position", "kind", "item_id"]],
                     items[["team_position", "kind", "item_id"]],
                     ["team_position", "kind", "item_id"])
    per = budget.groupby("batch_no").agg(n=("item_id", "size"), t=("batch_tokens", "first"),
                                         run=("running_tokens", "first"), kept=("kept", "first"))
    assert (per["n"] <= 12).all()
    assert (np.cumsum(per["t"]) == per["run"]).all()
    over = per.index[per["run"] > 100_000]
    first = over.min() if len(over) else None
    assert list(per["kept"]) == [first is None or b < first for b in per.index]


def test_nearest_farthest_and_residual_similarity(spark):
    d = data_dir("sf0.01")
    m = feature_jobs.role_feature_matrix(spark, d).toPandas()
    nf = feature_jobs.champion_nearest_farthest(spark, d).toPandas()
    for role, g in m.groupby("team_position"):
        x = g.pivot(index="champion_name", columns="feature", values="scaled_value")[
            feature_jobs.FEATURES].sort_index()
        names = list(x.index)
        v = x.to_numpy()
        dist = np.linalg.norm(v[:, None] - v[None], axis=2)
        for i, n in enumerate(names[:15]):
            others = [(round(dist[i, j], 10), names[j]) for j in range(len(names)) if j != i]
            near = [b for _, b in sorted(others)[:3]]
            far = [b for _, b in sorted(others, key=lambda t: (-t[0], t[1]))[:3]]
            mine = nf[(nf.team_position == role) & (nf.champion_name == n)]
            assert list(mine[mine.kind == "nearest"].sort_values("rank")["other_champion"]) == near
            assert list(mine[mine.kind == "farthest"].sort_values("rank")["other_champion"]) == far
    rows = cluster_jobs.role_clustering_job(spark, d).toPandas()
    sims = cluster_jobs.residual_similarity(spark, d).toPandas()
    for role, g in rows.groupby("team_position"):
        prof = {}
        for n, s, w in zip(g["champion_name"], g["strengths"], g["weaknesses"]):
            p = {e["name"]: e["value"] for e in w}
            p.update({e["name"]: e["value"] for e in s})
            prof[n] = p
        names = sorted(prof)[:8]
        got = sims[sims.team_position == role].set_index(["champion_name", "other_champion"])
        for a in names:
            for b in names:
                if a == b:
                    continue
                keys = sorted(set(prof[a]) | set(prof[b]))
                va = np.array([np.sign(prof[a].get(k, 0)) * np.log1p(abs(prof[a].get(k, 0)))
                               for k in keys])
                vb = np.array([np.sign(prof[b].get(k, 0)) * np.log1p(abs(prof[b].get(k, 0)))
                               for k in keys])
                na, nb = np.linalg.norm(va), np.linalg.norm(vb)
                want = 0.0 if na == 0 or nb == 0 else (va @ vb / (na * nb) + 1) / 2
                assert abs(got.loc[(a, b), "similarity"] - want) < 1e-9


def test_full_catalogue_agrees_with_core_measures(spark):
    from matchlens.plans import aggregation_jobs
    d = data_dir("odd")
    full = aggregation_jobs.full_measure_catalogue_aggregation(spark, d).toPandas()
    core = aggregation_jobs.champion_role_aggregation(spark, d).toPandas()
    assert len(full.columns) >= 190
    m = full.merge(core, on=["champion_id", "champion_name", "team_position"],
                   suffixes=("_full", "_core"))
    assert len(m) == len(core) == len(full)
    for c in ["total_games_played_in_role", "win_rate", "kda", "avg_kills", "avg_cs",
              "avg_vision_score", "pct_of_games_team_took_first_dragon", "role_play_rate"]:
        assert np.allclose(m[f"{c}_full"].astype(float), m[f"{c}_core"].astype(float),
                           equal_nan=True), c


def test_legacy_aggregation_columns(spark):
    from matchlens.plans import aggregation_jobs
    d = data_dir("sf0.01")
    got = aggregation_jobs.legacy_champion_aggregation(spark, d).toPandas()
    want = duck(d, ingest_jobs.ACCEPTED_MATCHES_SQL + """
        , champ AS (SELECT champion_id, count(DISTINCT match_id) AS cm FROM participants GROUP BY 1)
        , role AS (SELECT champion_id, team_position, count(DISTINCT match_id) AS rm
                   FROM participants GROUP BY 1, 2)
        , valid AS (SELECT r.champion_id, r.team_position FROM role r JOIN champ c USING (champion_id)
                    WHERE 100.0 * rm / cm >= 5)
        SELECT p.champion_id AS "championId", p.team_position AS "teamPosition",
          count(*) AS total_games_played_in_role, round(avg(kills), 2) AS avg_kills,
          round(sum(win::INTEGER) / count(*), 2) AS winrate,
          round(100.0 * avg(((summoner1_id = 4) OR (summoner2_id = 4))::INTEGER), 2)
            AS pct_games_w_flash
        FROM participants p JOIN valid v ON v.champion_id = p.champion_id
          AND v.team_position = p.team_position
        GROUP BY ALL""")
    m = got.merge(want, on=["championId", "teamPosition"], suffixes=("", "_sql"))
    assert len(m) == len(got) == len(want)
    for c in ["total_games_played_in_role", "avg_kills", "winrate", "pct_games_w_flash"]:
        assert np.allclose(m[c].astype(float), m[f"{c}_sql"].astype(float), atol=0.0101)


def test_factor_scores_properties(spark):
    d = data_dir("sf0.01")
    f = feature_jobs.factor_scores(spark, d).toPandas()
    assert f["factor"].max() <= 8
    assert np.isfinite(f["loading"]).all()
    assert f["communality"].between(0, 1).all()
    assert (f.groupby(["team_position", "factor"])["variance_explained"].nunique() == 1).all()
