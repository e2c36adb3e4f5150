"""Head-to-head matchups of champions in the same role.

All opponents of a participant are in the same match document, so pairs are
formed inside each document with higher-order functions: no self-join and no
shuffle until the final (map-side combined) aggregation. A match has ten
participants, so the pairs per document are bounded by the game itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import trim_ws
from matchlens.operators.ingest import slim_array

OPPONENT_ERROR = "Opp Champ Error"


def _role_rows(participants: Column) -> Column:
    """Participants with a role, reduced to distinct (team_id, team_position, champion_name, win)."""
    with_role = F.filter(participants,
                         lambda p: F.coalesce(F.length(trim_ws(p["team_position"])) > 0,
                                              F.lit(False)))
    return F.array_distinct(F.transform(with_role, lambda p: F.struct(
        p["team_id"].alias("team_id"), p["team_position"].alias("team_position"),
        p["champion_name"].alias("champion_name"), p["win"].alias("win"))))


PAIR_FIELDS = ["team_id", "team_position", "champion_name", "win", "participant_id"]


def lane_pairs(documents: DataFrame) -> DataFrame:
    """One row per ordered pair of rows of the same match and role on different teams."""
    rows = _role_rows(slim_array("participants", PAIR_FIELDS))

    def opponents(a):
        return F.transform(
            F.filter(rows, lambda b: (b["team_position"] == a["team_position"])
                     & (b["team_id"] != a["team_id"])),
            lambda b: F.struct(a["team_position"].alias("team_position"),
                               a["champion_name"].alias("champion_name"),
                               b["champion_name"].alias("opp_champion_name"),
                               a["win"].alias("win")))

    return (documents.select(F.explode(F.flatten(F.transform(rows, opponents))).alias("m"))
            .select("m.*"))


def matchup_stats(documents: DataFrame, min_games: int = 10) -> DataFrame:
    """Games, wins and (from `min_games` games) win rate per champion vs opponent and role."""
    pairs = lane_pairs(documents)
    g = pairs.groupBy("team_position", "champion_name", "opp_champion_name").agg(
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum(F.col("win").cast("long")).alias("wins"))
    return g.withColumn(
        "win_rate", F.when(F.col("number_of_games") >= min_games,
                           100.0 * F.col("wins") / F.col("number_of_games")))


def lane_opponents(documents: DataFrame) -> DataFrame:
    """Each participant with a role and its lane opponent's champion.

    In a (match, role) group of exactly two rows the opponent is the other
    row's champion; any other group size gives OPPONENT_ERROR for every row.
    """
    with_role = F.filter(slim_array("participants", PAIR_FIELDS), lambda p: F.coalesce(
        F.length(trim_ws(p["team_position"])) > 0, F.lit(False)))
    indexed = F.transform(with_role, lambda p, i: F.struct(i.alias("i"), p.alias("p")))

    def opponent(a):
        same = F.filter(indexed, lambda x: x["p"]["team_position"] == a["p"]["team_position"])
        other = F.element_at(F.filter(same, lambda x: x["i"] != a["i"]), 1)
        opp = F.when(F.size(same) == 2, other["p"]["champion_name"])
        return F.struct(a["p"]["champion_name"].alias("champion_name"),
                        a["p"]["team_position"].alias("team_position"),
                        a["p"]["win"].alias("win"),
                        F.when(F.size(same) == 2, opp).otherwise(F.lit(OPPONENT_ERROR))
                        .alias("opp_champion_name"))

    return (documents.select("match_id", F.explode(F.transform(indexed, opponent)).alias("o"))
            .select("match_id", "o.*"))


def counter_stats(documents: DataFrame) -> DataFrame:
    """Mean win (fraction) and games per champion_role against each lane opponent."""
    o = lane_opponents(documents)
    return (o.withColumn("name_role", F.concat("champion_name", F.lit("_"), "team_position"))
            .groupBy("name_role", "opp_champion_name")
            .agg(F.count(F.lit(1)).alias("number_of_games"),
                 F.avg(F.col("win").cast("int")).alias("win_rate")))
