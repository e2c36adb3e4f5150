"""Aggregation jobs: champion x role (x player) measures and their derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.numeric import pct
from matchlens.operators import aggregate, enrich, ingest, lookups
from matchlens.plans import ingest_jobs
from matchlens.plans.ingest_jobs import participants
from matchlens.functions.numeric import ratio
from matchlens.sources.match_schema import CHALLENGE_COLUMNS, PARTICIPANT_COLUMNS
from matchlens.sources.silver import table_state
from matchlens.sources.tables import BATCH_TABLE, read_table

PLAYER_KEYS = ["puuid", *aggregate.ROLE_KEYS]
PLAYER_CHAMPION_KEYS = ["puuid", *aggregate.CHAMPION_KEYS]


def fact(spark: SparkSession, base_dir: str, queue_ids=(ingest.RANKED_SOLO_QUEUE,),
         patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    """Participants left-joined to their team rows (narrow: teams ride in each row)."""
    return ingest.merged_fact(participants(spark, base_dir, queue_ids, patch, table))


def item_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.item_tag_lookup(read_table(spark, base_dir, "item_catalog"))


_TAG_MAPS: dict[tuple[int, str, str], object] = {}
_TAG_LISTS: dict[tuple[int, str, str], list[str]] = {}


def _catalogue_key(spark: SparkSession, base_dir: str) -> tuple[int, str, str]:
    return id(spark), base_dir, table_state(spark, base_dir, "item_catalog")


def item_tags(spark: SparkSession, base_dir: str) -> list[str]:
    """Sorted distinct tags of the finished-item lookup, collected once for each state of the catalogue."""
    key = _catalogue_key(spark, base_dir)
    if key not in _TAG_LISTS:
        _TAG_LISTS[key] = lookups.tag_list(item_lookup(spark, base_dir))
    return _TAG_LISTS[key]


def item_tag_map(spark: SparkSession, base_dir: str):
    """The item id -> tags lookup as a map literal, collected once for each state of the catalogue."""
    key = _catalogue_key(spark, base_dir)
    if key not in _TAG_MAPS:
        _TAG_MAPS[key] = lookups.lookup_map(item_lookup(spark, base_dir), "item_id", "tags")
    return _TAG_MAPS[key]


def enriched(spark: SparkSession, base_dir: str, queue_ids=(ingest.RANKED_SOLO_QUEUE,),
             patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    """Merged fact plus the enrichment columns."""
    return enrich.enrich(fact(spark, base_dir, queue_ids, patch), item_tag_map(spark, base_dir))


def champion_role_aggregation(spark: SparkSession, base_dir: str,
                              patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    """Per champion and role: games, rates and average performance measures."""
    return aggregate.core_measures(fact(spark, base_dir, patch=patch, table=table))


def role_top_champions(spark: SparkSession, base_dir: str, n: int = 3, min_games: int = 5) -> DataFrame:
    """The n most played champions of each role, as seeds for players without a history.

    Ranks run over the aggregated rows, a few hundred per role however many games there are.
    """
    games = F.col("total_games_played_in_role")
    order = Window.partitionBy("team_position").orderBy(games.desc(), "champion_name", "champion_id")
    return (champion_role_aggregation(spark, base_dir).filter(games >= min_games)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("team_position", "rank", "champion_name", games.alias("games"), "win_rate"))


def champion_role_player_aggregation(spark: SparkSession, base_dir: str,
                                     patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    """The same measures per champion, role and player."""
    out = aggregate.core_measures(fact(spark, base_dir, patch=patch, table=table), PLAYER_KEYS, PLAYER_CHAMPION_KEYS)
    return out.select("puuid", *aggregate.ROLE_KEYS, *aggregate.CORE_COLUMNS)


def participant_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dragon flags, item tags, completed items, spell names and role-only metrics."""
    return enriched(spark, base_dir).select("match_id", "participant_id",
                                            *enrich.ENRICHMENT_COLUMNS)


def item_tag_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item id to snake_case tags for finished items, plus the empty slot 0."""
    return item_lookup(spark, base_dir)


def tag_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tags of the finished-item lookup with how many items carry each."""
    return lookups.tag_universe(item_lookup(spark, base_dir))


def summoner_spell_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of games in which each champion-role took each summoner spell."""
    e = enriched(spark, base_dir)
    aggs = []
    for name in lookups.SUMMONER_SPELLS.values():
        took = ((F.coalesce(F.col("summoner_spell_1") == name, F.lit(False)))
                | (F.coalesce(F.col("summoner_spell_2") == name, F.lit(False))))
        aggs.append((F.avg(took.cast("int")) * 100.0).alias(f"pct_of_matches_with_{name}"))
    return e.groupBy("champion_name", "team_position").agg(*aggs)


def dragon_timing_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of games with a dragon takedown and how first takedowns split by window."""
    e = enriched(spark, base_dir)
    windows = {"5_to_7": "first_drag_takedown_min_5_to_7",
               "7_to_11": "first_drag_takedown_min_7_to_11",
               "11_to_15": "first_drag_takedown_min_11_to_15",
               "15_plus": "first_drag_takedown_min_15_plus"}
    aggs = [(F.avg("had_dragon_takedown") * 100.0).alias("pct_of_games_had_drag_takedown"),
            F.sum("had_dragon_takedown").alias("_takedowns")]
    for w, c in windows.items():
        aggs += [(F.avg(c) * 100.0).alias(f"pct_{w}"), F.sum(c).alias(f"_sum_{w}")]
    g = e.groupBy("champion_name", "team_position").agg(*aggs)
    return g.select("champion_name", "team_position", "pct_of_games_had_drag_takedown",
                    *[f"pct_{w}" for w in windows],
                    *[pct(F.col(f"_sum_{w}"), F.col("_takedowns")).alias(f"pct_{w}_given_takedown")
                      for w in windows])


def item_tag_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per champion-role and tag: mean tag count, mean completed items and their ratio."""
    e = enriched(spark, base_dir).select("champion_name", "team_position", "item_tags",
                                         "items_completed")
    tags = item_tags(spark, base_dir)
    groups = e.groupBy("champion_name", "team_position").agg(
        F.count(F.lit(1)).alias("_games"), F.avg("items_completed").alias("avg_items_completed"))
    counts = (e.select("champion_name", "team_position", F.explode("item_tags").alias("tag"))
              .groupBy("champion_name", "team_position", "tag")
              .agg(F.count(F.lit(1)).alias("_n")))
    tag_array = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    grid = groups.select("*", F.explode(tag_array).alias("tag"))
    out = grid.join(counts, ["champion_name", "team_position", "tag"], "left")
    avg_count = F.coalesce(F.col("_n"), F.lit(0)) / F.col("_games")
    return out.select("champion_name", "team_position", "tag",
                      avg_count.alias("avg_tag_count"), "avg_items_completed",
                      pct(avg_count, F.col("avg_items_completed")).alias("pct_of_matches_with_tag"))


def position_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common individual position, lane and raw role label per champion-role.

    `mode(..., deterministic=True)` breaks ties by the smallest value.
    """
    p = participants(spark, base_dir)
    return p.groupBy("champion_name", "team_position").agg(
        F.mode("individual_position", True).alias("mode_individual_position"),
        F.mode("lane", True).alias("mode_lane"),
        F.mode("role", True).alias("mode_role"))


def min_play_rate_filter(spark: SparkSession, base_dir: str, min_pct: float = 5.0) -> DataFrame:
    """Champion-roles that make up at least `min_pct` percent of the champion's games."""
    agg = champion_role_aggregation(spark, base_dir)
    return agg.filter(F.col("role_play_rate") >= min_pct).select(
        "champion_name", "team_position", "total_games_played_in_role", "role_play_rate")


def approx_distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct players (HyperLogLog++, 1 % rsd) and exact games per champion-role."""
    return participants(spark, base_dir).groupBy("champion_name", "team_position").agg(
        F.approx_count_distinct("puuid", 0.01).alias("players"),
        F.count(F.lit(1)).alias("games"))


def champion_role_game_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact games, distinct players and matches per day of game start and champion-role."""
    return (participants(spark, base_dir)
            .withColumn("day", F.to_date("game_creation"))
            .groupBy("day", "champion_name", "team_position")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_distinct("puuid").alias("players"),
                 F.count_distinct("match_id").alias("matches")))


def full_measure_catalogue_aggregation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every per champion-role measure of the catalogue (about 250 columns) in one pass."""
    e = enriched(spark, base_dir)
    tags = item_tags(spark, base_dir)
    types = dict((f.name, f.dataType.typeName()) for f in e.schema.fields)
    numeric = [c for c in PARTICIPANT_COLUMNS if types.get(c) in ("integer", "long", "double")]
    flags = [c for c in PARTICIPANT_COLUMNS if types.get(c) == "boolean" and c != "win"]
    extra = [*enrich.DRAGON_WINDOWS, "had_dragon_takedown", enrich.LATE_DRAGON_FLAG,
             "items_completed", *[n for spec, _ in enrich.ROLE_ONLY for n in spec]]
    aggs = aggregate.catalogue_aggregates(numeric, flags, CHALLENGE_COLUMNS,
                                          ingest.SNAKE_OBJECTIVES,
                                          list(lookups.SUMMONER_SPELLS.values()), tags, extra)
    # A fully stacked item in time counts as 1 when the challenge value is positive.
    stacked = F.when(F.col("challenges_mejais_full_stack_in_time") > 0, 1).otherwise(0)
    aggs.append(("pct_of_games_with_fully_stacked_mejais", F.avg(stacked) * 100.0))
    return aggregate.catalogue_measures(e, aggs, tags)


# Item tags as the catalogue writes them, for the legacy tag shares.
def _raw_tag_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = read_table(spark, base_dir, "item_catalog")
    return (cat.filter(F.col("builds_into").isNull() | (F.size("builds_into") == 0))
            .select(F.col("item_id").cast("int"), F.coalesce("tags", F.array().cast("array<string>"))
                    .alias("tags")))


LEGACY_WINDOWS = {"5to7": (300, 420), "7to11": (420, 660), "11to15": (660, 900)}


def legacy_champion_aggregation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older aggregation variant: legacy names, values rounded to 2 decimals.

    Keeps champion-roles with at least 5 % of the champion's distinct matches,
    adds modes of the reported positions, per-minute rates, first-dragon
    window shares among games with a takedown (half-open windows), tag shares
    over completed items with catalogue tag names, and summoner spell shares.
    """
    raw_map = lookups.lookup_map(_raw_tag_lookup(spark, base_dir), "item_id", "tags")
    f = enrich.enrich(fact(spark, base_dir), raw_map)
    raw_tags = sorted(r[0] for r in _raw_tag_lookup(spark, base_dir)
                      .select(F.explode("tags")).distinct().collect())
    champ = (f.groupBy("champion_id").agg(F.count_distinct("match_id").alias("_cm")))
    role = (f.groupBy("champion_id", "team_position")
            .agg(F.count_distinct("match_id").alias("_rm")))
    valid = (role.join(champ, "champion_id")
             .filter(100.0 * F.col("_rm") / F.col("_cm") >= 5.0)
             .select("champion_id", "team_position"))
    f = f.join(valid, ["champion_id", "team_position"], "left_semi")
    t = F.col("challenges_earliest_dragon_takedown")
    windows = {k: F.when(t.isNotNull() & (t > lo) & (t <= hi), 1).otherwise(0)
               for k, (lo, hi) in LEGACY_WINDOWS.items()}
    windows["15+"] = F.when(t > 900, 1).otherwise(0)
    aggs = [F.count(F.lit(1)).alias("total_games_played_in_role"),
            F.avg("kills").alias("avg_kills"), F.avg("deaths").alias("avg_deaths"),
            F.avg("assists").alias("avg_assists"),
            F.sum(F.col("win").cast("int")).alias("total_wins"),
            F.avg("total_minions_killed").alias("avg_cs"),
            F.avg("neutral_minions_killed").alias("avg_neutral_monsters_cs"),
            F.avg("time_played").alias("avg_time_played_per_game"),
            F.avg("gold_earned").alias("avg_gold_earned_per_game"),
            F.avg("total_damage_dealt_to_champions").alias("avg_dmg_dealt_to_champions"),
            F.sum(F.when(t.isNotNull(), 1).otherwise(0)).alias("_drag"),
            F.sum("items_completed").alias("_items"),
            F.mode("individual_position", True).alias("mode_individual_position"),
            F.mode("lane", True).alias("mode_lane"), F.mode("role", True).alias("mode_role"),
            F.mode("team_position", True).alias("mode_team_position")]
    aggs += [F.sum(c).alias(f"_w{k}") for k, c in windows.items()]
    aggs += [F.sum(F.size(F.filter("item_tags", lambda x: x == F.lit(tag)))).alias(f"_t{i}")
             for i, tag in enumerate(raw_tags)]
    for s in lookups.SUMMONER_SPELLS.values():
        took = (F.coalesce(F.col("summoner_spell_1") == s, F.lit(False))
                | F.coalesce(F.col("summoner_spell_2") == s, F.lit(False)))
        aggs.append(F.sum(took.cast("int")).alias(f"_s_{s}"))
    g = f.groupBy(F.col("champion_id").alias("championId"),
                  F.col("champion_name").alias("championName"),
                  F.col("team_position").alias("teamPosition")).agg(*aggs)
    minutes = F.col("avg_time_played_per_game") / 60.0
    games = F.col("total_games_played_in_role")

    def r2(c):
        return F.round(c, 2)

    cols = [
        "championId", "championName", "teamPosition", "total_games_played_in_role",
        r2(F.col("avg_kills")).alias("avg_kills"), r2(F.col("avg_deaths")).alias("avg_deaths"),
        r2(F.col("avg_assists")).alias("avg_assists"),
        r2(ratio(F.col("avg_kills") + F.col("avg_assists"), F.col("avg_deaths"))).alias("kda"),
        r2(ratio(F.col("total_wins"), games)).alias("winrate"),
        r2(ratio(F.col("avg_cs") + F.col("avg_neutral_monsters_cs"), minutes)).alias("cs_per_minute"),
        r2(ratio(F.col("avg_gold_earned_per_game"), minutes)).alias("gold_per_minute"),
        r2(ratio(F.col("avg_dmg_dealt_to_champions"), minutes)).alias("damage_per_minute"),
        "mode_individual_position", "mode_lane", "mode_role", "mode_team_position",
    ]
    cols += [r2(pct(F.col(f"_w{k}"), F.col("_drag"))).alias(f"pct_first_drag_tkd_min_{k}")
             for k in windows]
    cols += [r2(pct(F.col(f"_t{i}"), F.col("_items"))).alias(f"pct_items_{tag.lower()}_tag")
             for i, tag in enumerate(raw_tags)]
    cols += [r2(pct(F.col(f"_s_{s}"), games)).alias(f"pct_games_w_{s}")
             for s in lookups.SUMMONER_SPELLS.values()]
    return g.select(*cols)


# Reference SQL (DuckDB) for the champion x role (x player) aggregation; {keys}
# are the group keys and {champion} the keys of the champion total.
_MEASURES_SQL = """
, fact AS (
  SELECT p.*, t.dragon_first, t.dragon_kills, t.tower_kills
  FROM participants p LEFT JOIN teams t ON p.match_id = t.match_id AND p.team_id = t.team_id
), g AS (
  SELECT {keys},
    count(*) AS games, sum(win::INTEGER) AS wins,
    avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists,
    avg(kill_participation) AS avg_kill_participation,
    avg(total_damage_dealt_to_champions) AS avg_damage_dealt_to_champions,
    avg(magic_damage_dealt_to_champions) AS avg_magic_damage_dealt_to_champions,
    avg(physical_damage_dealt_to_champions) AS avg_physical_damage_dealt_to_champions,
    avg(true_damage_dealt_to_champions) AS avg_true_damage_dealt_to_champions,
    avg(gold_earned) AS avg_gold_earned_per_game, avg(vision_score) AS avg_vision_score,
    avg(total_minions_killed) + avg(neutral_minions_killed) AS avg_cs,
    avg(time_played) / 60.0 AS avg_time_played_per_game_minutes,
    100.0 * avg(first_blood_kill::INTEGER) AS pct_of_games_first_blood_kill,
    sum((highest_champion_damage = 1)::INTEGER) AS highest_damage_games,
    100.0 * avg(dragon_first::INTEGER) AS pct_of_games_team_took_first_dragon,
    avg(dragon_kills) AS avg_dragon_kills_by_team, avg(tower_kills) AS avg_tower_kills_by_team
  FROM fact GROUP BY {keys}
)
SELECT {keys},
  games AS total_games_played_in_role,
  sum(games) OVER (PARTITION BY {champion}) AS total_games_per_champion,
  100.0 * games / sum(games) OVER (PARTITION BY {champion}) AS role_play_rate,
  wins AS total_wins, 100.0 * wins / games AS win_rate,
  avg_kills, avg_deaths, avg_assists,
  CASE WHEN avg_deaths <> 0 THEN (avg_kills + avg_assists) / avg_deaths END AS kda,
  avg_kill_participation, avg_damage_dealt_to_champions, avg_magic_damage_dealt_to_champions,
  avg_physical_damage_dealt_to_champions, avg_true_damage_dealt_to_champions,
  avg_gold_earned_per_game, avg_vision_score, avg_cs,
  CASE WHEN avg_time_played_per_game_minutes <> 0
       THEN avg_cs / avg_time_played_per_game_minutes END AS avg_cs_per_minute,
  avg_time_played_per_game_minutes, pct_of_games_first_blood_kill,
  100.0 * highest_damage_games / games AS pct_of_games_with_highest_damage_dealt,
  pct_of_games_team_took_first_dragon, avg_dragon_kills_by_team, avg_tower_kills_by_team
FROM g
"""

CHAMPION_ROLE_AGGREGATION_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + _MEASURES_SQL.format(
    keys="champion_id, champion_name, team_position", champion="champion_id, champion_name")

CHAMPION_ROLE_PLAYER_AGGREGATION_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + _MEASURES_SQL.format(
    keys="puuid, champion_id, champion_name, team_position",
    champion="puuid, champion_id, champion_name")

MIN_PLAY_RATE_FILTER_SQL = (
    "SELECT champion_name, team_position, total_games_played_in_role, role_play_rate FROM ("
    + CHAMPION_ROLE_AGGREGATION_SQL + ") agg_rows WHERE role_play_rate >= 5")

POSITION_MODES_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, counted AS (
  SELECT champion_name, team_position, 'ip' AS k, individual_position AS v, count(*) AS n
  FROM participants WHERE individual_position IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT champion_name, team_position, 'lane', lane, count(*) FROM participants
  WHERE lane IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT champion_name, team_position, 'role', role, count(*) FROM participants
  WHERE role IS NOT NULL GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY champion_name, team_position, k
                               ORDER BY n DESC, v) AS r FROM counted
)
SELECT g.champion_name, g.team_position,
  max(CASE WHEN k = 'ip' THEN v END) AS mode_individual_position,
  max(CASE WHEN k = 'lane' THEN v END) AS mode_lane,
  max(CASE WHEN k = 'role' THEN v END) AS mode_role
FROM (SELECT DISTINCT champion_name, team_position FROM participants) g
LEFT JOIN best b ON b.champion_name = g.champion_name AND b.team_position = g.team_position
  AND b.r = 1
GROUP BY g.champion_name, g.team_position
"""

CHAMPION_ROLE_GAME_VOLUME_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
SELECT CAST(game_creation AS DATE) AS day, champion_name, team_position, count(*) AS games,
  count(DISTINCT puuid) AS players, count(DISTINCT match_id) AS matches
FROM participants GROUP BY ALL
"""

ITEM_TAG_LOOKUP_SQL = r"""
SELECT item_id::INTEGER AS item_id,
  list_transform(tags, lambda t: lower(regexp_replace(regexp_replace(t, '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
                                                  '([a-z0-9])([A-Z])', '\1_\2', 'g'))) AS tags
FROM item_catalog
WHERE (builds_into IS NULL OR len(builds_into) = 0) AND item_id <> 0
UNION ALL SELECT 0, []::VARCHAR[]
"""

TAG_UNIVERSE_SQL = """
SELECT tag, count(DISTINCT item_id) AS items
FROM (SELECT item_id, unnest(tags) AS tag FROM (""" + ITEM_TAG_LOOKUP_SQL + """))
GROUP BY tag
"""

# Participants with the enrichment columns, as reference SQL: dragon windows,
# item tags from the finished-item lookup, spell names, role-only metrics.
ENRICHED_PARTICIPANTS_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + r"""
, lookup AS (""" + ITEM_TAG_LOOKUP_SQL + """),
spells(id, name) AS (VALUES (1, 'cleanse'), (3, 'exhaust'), (4, 'flash'), (6, 'ghost'),
  (7, 'heal'), (11, 'smite'), (12, 'teleport'), (14, 'ignite'), (21, 'barrier')),
slots AS (
  SELECT p.match_id, p.participant_id, s.slot, s.item_id
  FROM participants p, unnest([{'slot': 0, 'item_id': p.item0}, {'slot': 1, 'item_id': p.item1},
                               {'slot': 2, 'item_id': p.item2}, {'slot': 3, 'item_id': p.item3},
                               {'slot': 4, 'item_id': p.item4}, {'slot': 5, 'item_id': p.item5}])
    AS u(s)
),
slot_tags AS (
  SELECT s.match_id, s.participant_id,
    flatten(list(l.tags ORDER BY s.slot) FILTER (WHERE l.item_id IS NOT NULL)) AS item_tags,
    count(*) FILTER (WHERE l.item_id IS NOT NULL AND s.item_id <> 0) AS items_completed
  FROM slots s LEFT JOIN lookup l ON s.item_id = l.item_id
  GROUP BY s.match_id, s.participant_id
),
enriched AS (
  SELECT p.*, a.p AS raw_p,
    CASE WHEN p.earliest_dragon_takedown IS NOT NULL THEN 1 ELSE 0 END AS had_dragon_takedown,
    CASE WHEN p.earliest_dragon_takedown BETWEEN 301 AND 420 THEN 1 ELSE 0 END
      AS first_drag_takedown_min_5_to_7,
    CASE WHEN p.earliest_dragon_takedown BETWEEN 421 AND 660 THEN 1 ELSE 0 END
      AS first_drag_takedown_min_7_to_11,
    CASE WHEN p.earliest_dragon_takedown BETWEEN 661 AND 900 THEN 1 ELSE 0 END
      AS first_drag_takedown_min_11_to_15,
    CASE WHEN p.earliest_dragon_takedown > 900 THEN 1 ELSE 0 END AS first_drag_takedown_min_15_plus,
    coalesce(t.item_tags, []) AS item_tags, coalesce(t.items_completed, 0) AS items_completed,
    s1.name AS summoner_spell_1, s2.name AS summoner_spell_2
  FROM participants p
  JOIN all_participants a ON a.match_id = p.match_id
    AND (a.p->>'$.participantId')::INTEGER = p.participant_id
  LEFT JOIN slot_tags t ON t.match_id = p.match_id AND t.participant_id = p.participant_id
  LEFT JOIN spells s1 ON s1.id = p.summoner1_id
  LEFT JOIN spells s2 ON s2.id = p.summoner2_id
)
"""

PARTICIPANT_ENRICHMENT_SQL = ENRICHED_PARTICIPANTS_SQL + """
SELECT match_id, participant_id, had_dragon_takedown, first_drag_takedown_min_5_to_7,
  first_drag_takedown_min_7_to_11, first_drag_takedown_min_11_to_15,
  first_drag_takedown_min_15_plus, item_tags, items_completed::INTEGER AS items_completed,
  summoner_spell_1, summoner_spell_2,
  CASE WHEN team_position = 'JUNGLE'
    THEN coalesce((raw_p->>'$.challenges.junglerKillsEarlyJungle')::INTEGER, 0) ELSE 0 END
    AS jungler_kills_early_jungle,
  CASE WHEN team_position = 'JUNGLE'
    THEN coalesce((raw_p->>'$.challenges.killsOnLanersEarlyJungleAsJungler')::INTEGER, 0) ELSE 0 END
    AS kills_on_laners_early_jungle_as_jungler,
  CASE WHEN team_position = 'JUNGLE'
    THEN coalesce((raw_p->>'$.challenges.moreEnemyJungleThanOpponent')::DOUBLE, 0) ELSE 0 END
    AS more_enemy_jungle_cs_than_opponent_as_jungler,
  CASE WHEN team_position = 'UTILITY'
    THEN coalesce((raw_p->>'$.challenges.completeSupportQuestInTime')::INTEGER, 0) ELSE 0 END
    AS complete_support_quest_in_time,
  CASE WHEN team_position IN ('TOP', 'MIDDLE', 'BOTTOM')
    THEN coalesce((raw_p->>'$.challenges.killsOnOtherLanesEarlyJungleAsLaner')::INTEGER, 0)
    ELSE 0 END AS kills_on_other_lanes_early_as_laner,
  CASE WHEN team_position IN ('TOP', 'MIDDLE', 'BOTTOM')
    THEN coalesce((raw_p->>'$.challenges.getTakedownsInAllLanesEarlyJungleAsLaner')::INTEGER, 0)
    ELSE 0 END AS takedowns_in_all_lanes_early_as_laner
FROM enriched
"""

SUMMONER_SPELL_USAGE_SQL = ENRICHED_PARTICIPANTS_SQL + """
SELECT champion_name, team_position,
  100.0 * avg(('cleanse' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_cleanse,
  100.0 * avg(('exhaust' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_exhaust,
  100.0 * avg(('flash' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_flash,
  100.0 * avg(('ghost' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_ghost,
  100.0 * avg(('heal' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_heal,
  100.0 * avg(('smite' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_smite,
  100.0 * avg(('teleport' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_teleport,
  100.0 * avg(('ignite' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_ignite,
  100.0 * avg(('barrier' IN (summoner_spell_1, summoner_spell_2))::INTEGER)
    AS pct_of_matches_with_barrier
FROM (SELECT champion_name, team_position, coalesce(summoner_spell_1, '') AS summoner_spell_1,
        coalesce(summoner_spell_2, '') AS summoner_spell_2 FROM enriched)
GROUP BY champion_name, team_position
"""

DRAGON_TIMING_SHARE_SQL = ENRICHED_PARTICIPANTS_SQL + """
SELECT champion_name, team_position,
  100.0 * avg(had_dragon_takedown) AS pct_of_games_had_drag_takedown,
  100.0 * avg(first_drag_takedown_min_5_to_7) AS pct_5_to_7,
  100.0 * avg(first_drag_takedown_min_7_to_11) AS pct_7_to_11,
  100.0 * avg(first_drag_takedown_min_11_to_15) AS pct_11_to_15,
  100.0 * avg(first_drag_takedown_min_15_plus) AS pct_15_plus,
  CASE WHEN sum(had_dragon_takedown) <> 0
    THEN 100.0 * sum(first_drag_takedown_min_5_to_7) / sum(had_dragon_takedown) END
    AS pct_5_to_7_given_takedown,
  CASE WHEN sum(had_dragon_takedown) <> 0
    THEN 100.0 * sum(first_drag_takedown_min_7_to_11) / sum(had_dragon_takedown) END
    AS pct_7_to_11_given_takedown,
  CASE WHEN sum(had_dragon_takedown) <> 0
    THEN 100.0 * sum(first_drag_takedown_min_11_to_15) / sum(had_dragon_takedown) END
    AS pct_11_to_15_given_takedown,
  CASE WHEN sum(had_dragon_takedown) <> 0
    THEN 100.0 * sum(first_drag_takedown_min_15_plus) / sum(had_dragon_takedown) END
    AS pct_15_plus_given_takedown
FROM enriched GROUP BY champion_name, team_position
"""

ITEM_TAG_SHARE_SQL = ENRICHED_PARTICIPANTS_SQL + """
, tag_list AS (SELECT DISTINCT unnest(tags) AS tag FROM lookup),
groups AS (SELECT champion_name, team_position, count(*) AS games,
             avg(items_completed) AS avg_items_completed FROM enriched GROUP BY ALL),
counts AS (SELECT champion_name, team_position, tag, count(*) AS n
           FROM (SELECT champion_name, team_position, unnest(item_tags) AS tag FROM enriched)
           GROUP BY ALL)
SELECT g.champion_name, g.team_position, t.tag,
  coalesce(c.n, 0) / g.games AS avg_tag_count, g.avg_items_completed,
  CASE WHEN g.avg_items_completed <> 0
    THEN 100.0 * (coalesce(c.n, 0) / g.games) / g.avg_items_completed END
    AS pct_of_matches_with_tag
FROM groups g CROSS JOIN tag_list t
LEFT JOIN counts c ON c.champion_name = g.champion_name AND c.team_position = g.team_position
  AND c.tag = t.tag
"""


def write_aggregation_outputs(spark: SparkSession, base_dir: str, out_dir: str,
                              patch: str = ingest.CURRENT_PATCH,
                              mode: str = "errorifexists") -> None:
    """Write the champion x role, champion x role x player and matchup tables.

    All three land in one table partitioned by patch, granularity and role, so
    readers prune to exactly the slice they need. The job fails with a clear
    message, before writing, when a role has no participant rows. With
    mode="overwrite" only the partitions of this patch are replaced.
    """
    from matchlens.plans.player_jobs import matchup_stats

    counts = {r[0]: r[1] for r in participants(spark, base_dir, patch=patch)
              .groupBy("team_position").count().collect()}
    aggregate.require_roles(counts)
    outputs = {
        "champion_x_role": champion_role_aggregation(spark, base_dir, patch),
        "champion_x_role_x_user": champion_role_player_aggregation(spark, base_dir, patch),
        "matchups": matchup_stats(spark, base_dir, patch=patch),
    }
    for granularity, df in outputs.items():
        (df.withColumn("patch", F.lit(patch)).withColumn("granularity", F.lit(granularity))
         .withColumn("role", F.col("team_position"))
         .write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("patch", "granularity", "role")
         .parquet(f"{out_dir}/{granularity}"))


def write_item_tag_lookup(spark: SparkSession, base_dir: str, path: str,
                          mode: str = "errorifexists") -> None:
    """The finished-item lookup as one JSON object from item id to tag list.

    The catalogue is small and bounded, so the object is assembled by one
    aggregation into a single row.
    """
    lookup = item_lookup(spark, base_dir)
    obj = lookup.agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct(F.col("item_id").cast("string"), "tags")))).alias("value"))
    obj.coalesce(1).write.mode(mode).text(path)


def read_aggregation(spark: SparkSession, out_dir: str, granularity: str,
                     role: str | None = None, patch: str | None = None) -> DataFrame:
    """Read one granularity of the written aggregation outputs, pruned to a role and patch."""
    df = spark.read.parquet(f"{out_dir}/{granularity}")
    if patch is not None:
        df = df.filter(F.col("patch") == patch)
    if role is not None:
        df = df.filter(F.col("role") == role)
    return df


def read_item_tag_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a written item lookup object back into (item_id, tags) rows."""
    text = spark.read.text(path)
    parsed = text.select(F.from_json("value", "map<string,array<string>>").alias("m"))
    return parsed.select(F.explode("m").alias("item_id", "tags")).select(
        F.col("item_id").cast("int"), "tags")


def champion_ban_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per champion: matches in which it was banned or picked, as counts and percentages.

    Bans come from the teams' ban lists (a champion banned by both teams counts
    once per match); picks from the participant rows. The catalogue names the
    champion; ids unknown to it keep a NULL name.
    """
    t = ingest_jobs.teams(spark, base_dir)
    # One number reaches the driver: the count of accepted matches.
    matches = ingest_jobs.accepted_documents(spark, base_dir).count()
    bans = (t.select("match_id", F.explode("bans.champion_id").alias("champion_id"))
            .filter(F.col("champion_id") > 0).distinct()
            .groupBy("champion_id").agg(F.count(F.lit(1)).alias("banned_matches")))
    picks = (participants(spark, base_dir).select("match_id", "champion_id").distinct()
             .groupBy("champion_id").agg(F.count(F.lit(1)).alias("picked_matches")))
    names = read_table(spark, base_dir, "champion_catalog").select(
        F.col("champion_id").cast("int"), F.col("champion_key").alias("champion_name"))
    both = bans.join(picks, "champion_id", "full").join(names, "champion_id", "left")
    total = F.lit(float(max(matches, 1)))
    return both.select(
        "champion_id", "champion_name",
        F.coalesce("banned_matches", F.lit(0)).alias("banned_matches"),
        F.coalesce("picked_matches", F.lit(0)).alias("picked_matches"),
        (100.0 * F.coalesce("banned_matches", F.lit(0)) / total).alias("ban_rate"),
        (100.0 * F.coalesce("picked_matches", F.lit(0)) / total).alias("pick_rate"))


CHAMPION_BAN_RATES_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, bans AS (
  SELECT DISTINCT a.match_id, (b->>'$.championId')::INTEGER AS champion_id
  FROM accepted a, unnest(json_extract(a.doc, '$.info.teams[*]')) AS u(t),
    unnest(json_extract(u.t, '$.bans[*]')) AS v(b)
  WHERE (b->>'$.championId')::INTEGER > 0
), banned AS (SELECT champion_id, count(*) AS banned_matches FROM bans GROUP BY 1),
picked AS (SELECT champion_id, count(DISTINCT match_id) AS picked_matches
           FROM participants GROUP BY 1),
total AS (SELECT count(*) AS n FROM accepted)
SELECT coalesce(b.champion_id, p.champion_id) AS champion_id, c.champion_key AS champion_name,
  coalesce(banned_matches, 0) AS banned_matches, coalesce(picked_matches, 0) AS picked_matches,
  100.0 * coalesce(banned_matches, 0) / total.n AS ban_rate,
  100.0 * coalesce(picked_matches, 0) / total.n AS pick_rate
FROM banned b FULL JOIN picked p ON b.champion_id = p.champion_id
CROSS JOIN total
LEFT JOIN champion_catalog c ON c.champion_id = coalesce(b.champion_id, p.champion_id)
"""
