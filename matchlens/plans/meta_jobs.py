"""What is played and what wins: builds, duos, ladder tiers, match leaders and active players."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.text import trim_ws
from matchlens.operators import aggregate
from matchlens.operators.ingest import slim_array
from matchlens.operators.lookups import EMPTY_SLOT, ITEM_SLOTS
from matchlens.plans import ingest_jobs
from matchlens.plans.aggregation_jobs import item_lookup
from matchlens.plans.collection_jobs import TIER_ORDER
from matchlens.plans.ingest_jobs import accepted_documents, participants
from matchlens.plans.repository_jobs import PATCH_TABLES
from matchlens.sources.silver import derived_table
from matchlens.sources.tables import read_table

ROLE_CHAMPION = ["champion_name", "team_position"]
MIN_DUO_GAMES = 10
ACTIVE_DAYS = 7
# log2 of a sketch's buckets: merged sketches are off by 1.2 percent (one standard error).
SKETCH_SIZE = 13


def game_leader_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per champion and role, the percentage of all games in which the player led the match.

    Games without the challenge stay in the total, so a share is never NULL.
    """
    leads = {
        "pct_of_games_with_highest_crowd_control_score": F.col("challenges_highest_crowd_control_score") == 1,
        "pct_of_games_with_highest_wards_killed": F.col("challenges_highest_ward_kills") == 1,
        "total_games_completed_supp_quest_first": F.col("challenges_faster_support_quest_completion") == 1,
        "pct_games_first_to_complete_item": F.col("challenges_fastest_legendary").isNotNull(),
    }
    return participants(spark, base_dir).groupBy(aggregate.ROLE_KEYS).agg(
        F.count("*").alias("games"), *((100.0 * F.count_if(led) / F.count("*")).alias(n) for n, led in leads.items()))


def _duos(documents: DataFrame) -> DataFrame:
    """Every pair of team mates once, formed inside each match document, so no row is shuffled for it."""
    known = F.filter(slim_array("participants", ["team_position", "champion_name", "win", "team_id"]), lambda p: (
        (F.length(trim_ws(p["team_position"])) > 0) & p["champion_name"].isNotNull() & p["team_id"].isNotNull()))
    rows = F.array_sort(known)  # by role, then champion

    def later_mates(a: Column, place: Column) -> Column:
        mates = F.filter(rows, lambda b, k: (k > place) & (b["team_id"] == a["team_id"]))
        return F.transform(mates, lambda b: F.struct(
            a["team_position"].alias("position_a"), a["champion_name"].alias("champion_a"),
            b["team_position"].alias("position_b"), b["champion_name"].alias("champion_b"), (a["win"] & b["win"]).alias("won")))

    return documents.select(F.explode(F.flatten(F.transform(rows, later_mates))).alias("duo")).select("duo.*")


def duo_synergy_stats(spark: SparkSession, base_dir: str, min_games: int = MIN_DUO_GAMES) -> DataFrame:
    """How often pairs of champions on one team win, against the mean of what each wins on its own.

    Rates of a duo are NULL below `min_games` games.
    """
    duo = ["position_a", "champion_a", "position_b", "champion_b"]
    games = _duos(accepted_documents(spark, base_dir)).groupBy(duo).agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"))
    own = participants(spark, base_dir).dropna(subset=["team_id", "champion_name"]).groupBy(ROLE_CHAMPION).agg(
        (100.0 * F.count_if("win") / F.count("*")).alias("rate"))
    for side in "ab":
        games = games.join(own.select(F.col("team_position").alias(f"position_{side}"), F.col("champion_name").alias(
            f"champion_{side}"), F.col("rate").alias(f"rate_{side}")), [f"position_{side}", f"champion_{side}"])
    rate = F.when(F.col("games") >= min_games, 100.0 * F.col("wins") / F.col("games"))
    expected = (F.col("rate_a") + F.col("rate_b")) / 2
    return games.select(*duo, "games", "wins", rate.alias("win_rate"), expected.alias("expected_win_rate"),
                        (rate - expected).alias("synergy"))


def _choices() -> Column:
    """What a participant chose, as (component, option) without repeats."""
    def style(description: str) -> Column:
        return F.get(F.filter("perks.styles", lambda s: s["description"] == description), 0)

    def choice(component: str, value: Column) -> Column:
        return F.struct(F.lit(component).alias("component"), value.cast("string").alias("option"))

    spells = F.concat(F.least("summoner1_id", "summoner2_id"), F.lit("+"), F.greatest("summoner1_id", "summoner2_id"))
    both = F.col("summoner1_id").isNotNull() & F.col("summoner2_id").isNotNull()
    chosen = [choice("keystone", F.get(style("primaryStyle")["selections"], 0)["perk"]),
              choice("secondary_style", style("subStyle")["style"]),
              choice("spells", F.when(both, spells)), *(choice("item", F.col(slot)) for slot in ITEM_SLOTS)]
    return F.array_distinct(F.filter(F.array(*chosen), lambda c: c["option"].isNotNull()))


def champion_build_guide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per champion and role: runes, spell pairs and finished items by how often they are chosen, and how often they win.

    Choices are counted before items are looked up, so the catalogue meets a few
    thousand counts instead of every participant's slots.
    """
    everyone = F.array(F.struct(F.lit("").alias("component"), F.lit("").alias("option")))
    counts = participants(spark, base_dir).select(
        *ROLE_CHAMPION, "win", F.explode(F.concat(everyone, _choices())).alias("c")).groupBy(
        *ROLE_CHAMPION, "c.component", "c.option").agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    whole = F.max(F.when(F.col("component") == "", F.col("games"))).over(Window.partitionBy(ROLE_CHAMPION))
    items = item_lookup(spark, base_dir).where(F.col("item_id") != EMPTY_SLOT).select(
        F.lit("item").alias("component"), F.col("item_id").cast("string").alias("option"), F.lit(True).alias("finished")).distinct()
    order = Window.partitionBy(*ROLE_CHAMPION, "component").orderBy(F.desc("games"), "option")
    return counts.withColumn("pick_rate", 100.0 * F.col("games") / whole).join(items, ["component", "option"], "left").where(
        (F.col("component") != "") & ((F.col("component") != "item") | F.col("finished"))).select(
        *ROLE_CHAMPION, "component", "option", "games", "wins", "pick_rate",
        (100.0 * F.col("wins") / F.col("games")).alias("win_rate"), F.row_number().over(order).alias("rank"))


def ladder_tier_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games, players, win and pick rates of each champion and role among the players of a ladder tier.

    A player listed several times has the highest of the tiers. Games are counted
    per player before tiers are joined, so a very active player is one row there.
    """
    tiers = F.array(*map(F.lit, TIER_ORDER))
    ladder = read_table(spark, base_dir, "league_entries").where(
        F.col("puuid").isNotNull() & F.col("tier").isin(TIER_ORDER)).groupBy("puuid").agg(
        F.min(F.array_position(tiers, F.col("tier"))).cast("int").alias("place"))
    played = participants(spark, base_dir).groupBy("puuid", *ROLE_CHAMPION).agg(
        F.count("*").alias("games"), F.count_if("win").alias("wins"))
    found = played.join(ladder, "puuid").groupBy(F.element_at(tiers, F.col("place")).alias("tier"), *ROLE_CHAMPION).agg(
        F.sum("games").alias("games"), F.count("*").alias("players"), F.sum("wins").alias("wins"))
    whole = F.sum("games").over(Window.partitionBy("tier", "team_position"))
    return found.select("tier", *ROLE_CHAMPION, "games", "players", (100.0 * F.col("wins") / F.col("games")).alias("win_rate"),
                        (100.0 * F.col("games") / whole).alias("pick_rate"))


def daily_players(spark: SparkSession, base_dir: str, patch: str) -> DataFrame:
    """Per day, champion and role of a patch: games, and a sketch of the players. Stored once for each state of the batches."""
    table = PATCH_TABLES[patch]

    def summaries() -> DataFrame:
        rows = participants(spark, base_dir, patch=patch, table=table).where(F.col("game_creation").isNotNull())
        return rows.groupBy(F.to_date("game_creation").alias("day"), *ROLE_CHAMPION).agg(
            F.count("*").alias("games"), F.hll_sketch_agg("puuid", SKETCH_SIZE).alias("players"))

    return derived_table(spark, base_dir, f"daily-players-{patch}", f"size-{SKETCH_SIZE}", (table,), summaries)


def rolling_active_players(spark: SparkSession, base_dir: str, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per day, champion and role: games and about how many different players in the `days` days up to it.

    Reads the stored daily summaries of both patches only. Their sketches are merged,
    so a player of several days, or of both patches, counts once.
    """
    daily = reduce(DataFrame.unionByName, (daily_players(spark, base_dir, patch) for patch in PATCH_TABLES))
    later = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return daily.withColumn("day", later).join(daily.select("day").distinct(), "day", "left_semi").groupBy(
        "day", *ROLE_CHAMPION).agg(F.sum("games").alias("games"), F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


# Reference SQL (DuckDB) used to test the jobs above.
GAME_LEADER_SHARES_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
SELECT (p->>'$.championId')::INTEGER AS champion_id, p->>'$.championName' AS champion_name,
  p->>'$.teamPosition' AS team_position, count(*) AS games,
  100.0 * count(*) FILTER ((p->>'$.challenges.highestCrowdControlScore')::DOUBLE = 1) / count(*)
    AS pct_of_games_with_highest_crowd_control_score,
  100.0 * count(*) FILTER ((p->>'$.challenges.highestWardKills')::DOUBLE = 1) / count(*)
    AS pct_of_games_with_highest_wards_killed,
  100.0 * count(*) FILTER ((p->>'$.challenges.fasterSupportQuestCompletion')::DOUBLE = 1) / count(*)
    AS total_games_completed_supp_quest_first,
  100.0 * count(p->>'$.challenges.fastestLegendary') / count(*) AS pct_games_first_to_complete_item
FROM all_participants WHERE trim(p->>'$.teamPosition') <> '' GROUP BY 1, 2, 3
"""

DUO_SYNERGY_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, p AS (SELECT *, row_number() OVER (ORDER BY match_id, team_id, team_position, champion_name) AS i
        FROM participants WHERE team_id IS NOT NULL AND champion_name IS NOT NULL),
own AS (SELECT team_position, champion_name, 100.0 * count(*) FILTER (win) / count(*) AS rate FROM p GROUP BY ALL),
duos AS (
  SELECT a.team_position AS position_a, a.champion_name AS champion_a, b.team_position AS position_b,
    b.champion_name AS champion_b, count(*) AS games, count(*) FILTER (a.win AND b.win) AS wins
  FROM p a JOIN p b ON a.match_id = b.match_id AND a.team_id = b.team_id AND a.i < b.i GROUP BY ALL
)
SELECT d.*, CASE WHEN games >= 10 THEN 100.0 * wins / games END AS win_rate, (x.rate + y.rate) / 2 AS expected_win_rate,
  CASE WHEN games >= 10 THEN 100.0 * wins / games END - (x.rate + y.rate) / 2 AS synergy
FROM duos d JOIN own x ON x.team_position = position_a AND x.champion_name = champion_a
JOIN own y ON y.team_position = position_b AND y.champion_name = champion_b
"""

CHAMPION_BUILD_GUIDE_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, p AS (
  SELECT row_number() OVER () AS i, p->>'$.championName' AS champion_name, p->>'$.teamPosition' AS team_position,
    (p->>'$.win')::BOOLEAN AS win, p FROM all_participants WHERE trim(p->>'$.teamPosition') <> ''
), styles AS (SELECT i, unnest(json_extract(p, '$.perks.styles[*]')) AS s FROM p),
slots AS (SELECT i, unnest([p->>'$.item0', p->>'$.item1', p->>'$.item2', p->>'$.item3', p->>'$.item4', p->>'$.item5']) AS item FROM p),
options AS (
  SELECT i, 'keystone' AS component, s->>'$.selections[0].perk' AS option FROM styles WHERE s->>'$.description' = 'primaryStyle'
  UNION SELECT i, 'secondary_style', s->>'$.style' FROM styles WHERE s->>'$.description' = 'subStyle'
  UNION SELECT i, 'spells', CASE WHEN a <= b THEN a || '+' || b WHEN a > b THEN b || '+' || a END
    FROM (SELECT i, (p->>'$.summoner1Id')::INTEGER AS a, (p->>'$.summoner2Id')::INTEGER AS b FROM p)
  UNION SELECT i, 'item', item FROM slots WHERE item <> '0' AND item::INTEGER IN (
    SELECT item_id FROM item_catalog WHERE coalesce(len(builds_into), 0) = 0)
), whole AS (SELECT champion_name, team_position, count(*) AS n FROM p GROUP BY ALL),
counts AS (
  SELECT champion_name, team_position, component, option, count(*) AS games, count(*) FILTER (win) AS wins
  FROM options JOIN p USING (i) WHERE option IS NOT NULL GROUP BY ALL
)
SELECT c.*, 100.0 * games / n AS pick_rate, 100.0 * wins / games AS win_rate, row_number() OVER (
  PARTITION BY c.champion_name, c.team_position, component ORDER BY games DESC, option)::INTEGER AS rank
FROM counts c JOIN whole w ON w.champion_name IS NOT DISTINCT FROM c.champion_name AND w.team_position = c.team_position
"""

LADDER_TIER_META_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, ladder AS (
  SELECT puuid, min(list_position(['CHALLENGER', 'GRANDMASTER', 'MASTER', 'DIAMOND'], tier)) AS place FROM league_entries
  WHERE puuid IS NOT NULL AND tier IN ('CHALLENGER', 'GRANDMASTER', 'MASTER', 'DIAMOND') GROUP BY puuid
)
SELECT ['CHALLENGER', 'GRANDMASTER', 'MASTER', 'DIAMOND'][place] AS tier, champion_name, team_position, count(*) AS games,
  count(DISTINCT puuid) AS players, 100.0 * count(*) FILTER (win) / count(*) AS win_rate,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY place, team_position) AS pick_rate
FROM participants JOIN ladder USING (puuid) GROUP BY place, champion_name, team_position
"""
