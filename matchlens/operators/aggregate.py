"""Champion x role measures at several grains from one declarative spec.

A measure is (name, aggregate expression); all measures of a grain go into a
single `groupBy().agg()`, so Spark computes them in one hash aggregation with
map-side partial aggregation (one partial row per group and task, whatever
the skew of the group keys). Ratios that need whole-group totals are derived
after the aggregation, and the champion total is a window over the already
aggregated rows (a few rows per champion), never over raw participant rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.numeric import pct, ratio

ROLES = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
CHAMPION_KEYS = ["champion_id", "champion_name"]
ROLE_KEYS = [*CHAMPION_KEYS, "team_position"]


def flag_sum(col: Column) -> Column:
    """Sum of a 0/1 condition; NULL inputs stay NULL so all-NULL gives NULL."""
    return F.sum(col.cast("int"))


def core_aggregates() -> list[tuple[str, Column]]:
    """Core measures of the aggregation job (name, aggregate over participant rows)."""
    return [
        ("total_games_played_in_role", F.count(F.lit(1))),
        ("total_wins", F.sum(F.col("win").cast("long"))),
        ("avg_kills", F.avg("kills")),
        ("avg_deaths", F.avg("deaths")),
        ("avg_assists", F.avg("assists")),
        ("avg_kill_participation", F.avg("challenges_kill_participation")),
        ("avg_damage_dealt_to_champions", F.avg("total_damage_dealt_to_champions")),
        ("avg_magic_damage_dealt_to_champions", F.avg("magic_damage_dealt_to_champions")),
        ("avg_physical_damage_dealt_to_champions", F.avg("physical_damage_dealt_to_champions")),
        ("avg_true_damage_dealt_to_champions", F.avg("true_damage_dealt_to_champions")),
        ("avg_gold_earned_per_game", F.avg("gold_earned")),
        ("avg_vision_score", F.avg("vision_score")),
        ("_avg_minions", F.avg("total_minions_killed")),
        ("_avg_monsters", F.avg("neutral_minions_killed")),
        ("avg_time_played_per_game_minutes", F.avg("time_played") / 60.0),
        ("pct_of_games_first_blood_kill", F.avg(F.col("first_blood_kill").cast("int")) * 100.0),
        ("_highest_damage_games", flag_sum(F.col("challenges_highest_champion_damage") == 1)),
        ("pct_of_games_team_took_first_dragon",
         F.avg(F.col("team_dragon_first").cast("int")) * 100.0),
        ("avg_dragon_kills_by_team", F.avg("team_dragon_kills")),
        ("avg_tower_kills_by_team", F.avg("team_tower_kills")),
    ]


CORE_COLUMNS = [
    "total_games_played_in_role", "total_games_per_champion", "role_play_rate", "total_wins",
    "win_rate", "avg_kills", "avg_deaths", "avg_assists", "kda", "avg_kill_participation",
    "avg_damage_dealt_to_champions", "avg_magic_damage_dealt_to_champions",
    "avg_physical_damage_dealt_to_champions", "avg_true_damage_dealt_to_champions",
    "avg_gold_earned_per_game", "avg_vision_score", "avg_cs", "avg_cs_per_minute",
    "avg_time_played_per_game_minutes", "pct_of_games_first_blood_kill",
    "pct_of_games_with_highest_damage_dealt", "pct_of_games_team_took_first_dragon",
    "avg_dragon_kills_by_team", "avg_tower_kills_by_team",
]


def aggregate_measures(fact: DataFrame, keys: Sequence[str], champion_keys: Sequence[str],
                       aggregates: Sequence[tuple[str, Column]]) -> DataFrame:
    """groupBy(keys).agg(measures) plus the champion's games over all roles."""
    grouped = fact.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggregates])
    champion = Window.partitionBy(*champion_keys)
    return grouped.withColumn(
        "total_games_per_champion", F.sum("total_games_played_in_role").over(champion))


def core_measures(fact: DataFrame, keys: Sequence[str] = ROLE_KEYS,
                  champion_keys: Sequence[str] = CHAMPION_KEYS) -> DataFrame:
    """Games, wins, rates and average performance per group of `keys`."""
    g = aggregate_measures(fact, keys, champion_keys, core_aggregates())
    games = F.col("total_games_played_in_role")
    avg_cs = F.col("_avg_minions") + F.col("_avg_monsters")
    return g.select(
        *keys,
        *[F.col(c) for c in ("total_games_played_in_role", "total_games_per_champion")],
        pct(games, F.col("total_games_per_champion")).alias("role_play_rate"),
        "total_wins",
        pct(F.col("total_wins"), games).alias("win_rate"),
        "avg_kills", "avg_deaths", "avg_assists",
        ratio(F.col("avg_kills") + F.col("avg_assists"), F.col("avg_deaths")).alias("kda"),
        "avg_kill_participation", "avg_damage_dealt_to_champions",
        "avg_magic_damage_dealt_to_champions", "avg_physical_damage_dealt_to_champions",
        "avg_true_damage_dealt_to_champions", "avg_gold_earned_per_game", "avg_vision_score",
        avg_cs.alias("avg_cs"),
        ratio(avg_cs, F.col("avg_time_played_per_game_minutes")).alias("avg_cs_per_minute"),
        "avg_time_played_per_game_minutes", "pct_of_games_first_blood_kill",
        pct(F.col("_highest_damage_games"), games).alias("pct_of_games_with_highest_damage_dealt"),
        "pct_of_games_team_took_first_dragon", "avg_dragon_kills_by_team",
        "avg_tower_kills_by_team",
    )


def require_roles(counts: dict[str, int], roles: Sequence[str] = ROLES) -> None:
    """Fail with a clear message when a role that must be written has no rows."""
    missing = [r for r in roles if counts.get(r, 0) == 0]
    if missing:
        raise ValueError(f"no participant rows for role(s) {', '.join(missing)}; "
                         "refusing to write an empty role partition")


# Participant fields that are identifiers or slots, not performance measures.
NON_MEASURE_FIELDS = {"participant_id", "team_id", "champion_id", "summoner1_id", "summoner2_id",
                      "item0", "item1", "item2", "item3", "item4", "item5", "item6",
                      "profile_icon"}


def catalogue_aggregates(numeric_fields: Sequence[str], flag_fields: Sequence[str],
                         challenge_fields: Sequence[str], objectives: Sequence[str],
                         spells: Sequence[str], tags: Sequence[str],
                         extra_avgs: Sequence[str]) -> list[tuple[str, Column]]:
    """The complete measure catalogue, generated by rule from the declared schema.

    avg_<field> for numeric participant fields, pct_of_games_<flag> for boolean
    flags, avg_challenges_<key> for challenge keys, team first-objective rates
    and kill averages, spell shares and tag counts.
    """
    out: list[tuple[str, Column]] = [
        ("total_games_played_in_role", F.count(F.lit(1))),
        ("total_wins", F.sum(F.col("win").cast("long"))),
    ]
    out += [(f"avg_{c}", F.avg(c)) for c in numeric_fields if c not in NON_MEASURE_FIELDS]
    out += [(f"pct_of_games_{c}", F.avg(F.col(c).cast("int")) * 100.0) for c in flag_fields]
    out += [(f"avg_challenges_{c}", F.avg(f"challenges_{c}")) for c in challenge_fields]
    for o in objectives:
        out += [(f"pct_of_games_team_took_first_{o}",
                 F.avg(F.col(f"team_{o}_first").cast("int")) * 100.0),
                (f"avg_{o}_kills_by_team", F.avg(f"team_{o}_kills"))]
    out += [(f"avg_{c}", F.avg(c)) for c in extra_avgs]
    for s in spells:
        took = (F.coalesce(F.col("summoner_spell_1") == s, F.lit(False))
                | F.coalesce(F.col("summoner_spell_2") == s, F.lit(False)))
        out.append((f"pct_of_matches_with_{s}", F.avg(took.cast("int")) * 100.0))
    for t in tags:
        # Filters are built eagerly, so each lambda sees its own tag.
        out.append((f"_tag_{t}", F.avg(F.size(F.filter("item_tags", lambda x: x == F.lit(t))))))
    return out


def catalogue_measures(fact: DataFrame, aggregates: Sequence[tuple[str, Column]],
                       tags: Sequence[str], keys: Sequence[str] = ROLE_KEYS,
                       champion_keys: Sequence[str] = CHAMPION_KEYS) -> DataFrame:
    """One wide row per group: every catalogue measure plus the derived ratios."""
    g = aggregate_measures(fact, keys, champion_keys, aggregates)
    games = F.col("total_games_played_in_role")
    derived = [
        pct(games, F.col("total_games_per_champion")).alias("role_play_rate"),
        pct(F.col("total_wins"), games).alias("win_rate"),
        ratio(F.col("avg_kills") + F.col("avg_assists"), F.col("avg_deaths")).alias("kda"),
        (F.col("avg_total_minions_killed") + F.col("avg_neutral_minions_killed")).alias("avg_cs"),
        ratio(F.col("avg_total_minions_killed") + F.col("avg_neutral_minions_killed"),
              F.col("avg_time_played") / 60.0).alias("avg_cs_per_minute"),
    ]
    derived += [pct(F.col(f"_tag_{t}"), F.col("avg_items_completed"))
                .alias(f"pct_of_matches_with_{t}") for t in tags]
    keep = [c for c in g.columns if not c.startswith("_tag_")]
    return g.select(*keep, *derived)
