"""Comparing all champions of a role: sparse features, zero vectors, ties and several roles."""

from __future__ import annotations

import math
import random

from matchlens.operators import pairs
from matchlens.plans import player_jobs

SCHEMA = "team_position string, champion_name string, feature string, value double"


def test_cosines_equal_brute_force(spark):
    draw = random.Random(5)
    vectors = {(role, f"c{k}"): {f"f{j}": float(draw.randint(-3, 3)) for j in draw.sample(range(8), draw.randint(1, 5))}
               for role in ("TOP", "JUNGLE") for k in range(9)}
    vectors["TOP", "zero"] = {"f1": 0.0}
    vectors["TOP", "apart"] = {"alone": 2.0}
    rows = [(*key, f, v) for key, vector in vectors.items() for f, v in vector.items()]
    values = pairs.unit_length(pairs.with_presence(spark.createDataFrame(rows, SCHEMA)))
    got = {(r[0], r[1], r[2]): r[3] for r in pairs.dot_products(values, "cosine").collect()}
    want = {}
    for (role, a), x in vectors.items():
        for (other_role, b), y in vectors.items():
            if role == other_role and a != b:
                size = math.hypot(*x.values()) * math.hypot(*y.values())
                want[role, a, b] = sum(v * y.get(f, 0.0) for f, v in x.items()) / size if size else None
    assert got.keys() == want.keys()
    assert all(got[k] is None if w is None else math.isclose(got[k], w, abs_tol=1e-12) for k, w in want.items())


def test_rank_breaks_ties_by_name_whatever_the_rounding(spark):
    rows = [("TOP", "a", "d", 0.1 + 0.2), ("TOP", "a", "b", 0.3), ("TOP", "a", "c", 0.5)]
    found = pairs.ranked(spark.createDataFrame(rows, "team_position string, champion_name string, other_champion string, s double"),
                         "s", 2, descending=False)
    assert [(r.rank, r.other_champion) for r in found.orderBy("rank").collect()] == [(1, "b"), (2, "d")]


def test_matchup_profiles_take_the_opposite_matchup_where_their_own_is_missing(spark):
    cells = spark.createDataFrame([("TOP", "a", "b", 0.4), ("TOP", "a", "c", 0.6), ("TOP", "b", "c", 0.5)],
                                  "team_position string, champion_name string, opp_champion_name string, win_rate double")
    got = {(r.champion_name, r.feature): round(r.value, 6) for r in player_jobs.matchup_profiles(cells).collect()}
    z = round(math.sqrt(0.5), 6)
    assert got == {("a", "b"): -z, ("a", "c"): z, ("b", "a"): -z, ("c", "a"): z, ("b", "c"): 0.0, ("c", "b"): 0.0}
