"""Reports for all players at once: what to play next, and against whom."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.plans import feature_jobs, ingest_jobs, player_jobs
from matchlens.plans.aggregation_jobs import champion_role_player_aggregation
from matchlens.plans.ingest_jobs import participants
from matchlens.plans.label_jobs import parse_label_lines
from matchlens.sources.silver import stored_once

PLAYER_ROLE = ["puuid", "team_position"]


def recommendation_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role and champion: other champions in four sections, ranked as their sources rank them."""
    distances = feature_jobs.champion_nearest_farthest(spark, base_dir)
    sections = {
        "same_mains": player_jobs.co_play_recommendation(spark, base_dir).withColumnRenamed("also_played", "other"),
        "round_out_pool": player_jobs.counter_pick_alternatives(spark, base_dir).withColumnRenamed("alternative", "other"),
        "similar": distances.where("kind = 'nearest'").withColumnRenamed("other_champion", "other"),
        "different": distances.where("kind = 'farthest'").withColumnRenamed("other_champion", "other"),
    }
    return reduce(DataFrame.unionByName, (
        found.select("team_position", F.col("champion_name").alias("main_champion"), F.lit(section).alias("section"),
                     F.col("rank").cast("int").alias("rank"), F.col("other").alias("champion_name"))
        for section, found in sections.items()))


def player_recommendation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All recommendations around the champion that a player wins most with in a role, with their descriptions.

    Of champions with the same win rate, the one played most counts, then the first by
    name. Players and roles without such a champion, and sections without
    recommendations for it, are absent.
    """
    games = champion_role_player_aggregation(spark, base_dir).groupBy(*PLAYER_ROLE, "champion_name").agg(
        F.sum("total_games_played_in_role").alias("player_games"))
    best = player_jobs.representative_champion(spark, base_dir).select(*PLAYER_ROLE, "champion_name").distinct().join(
        games, [*PLAYER_ROLE, "champion_name"]).groupBy(PLAYER_ROLE).agg(
        F.min(F.struct(-F.col("player_games"), "champion_name"))["champion_name"].alias("main_champion"))
    labels = parse_label_lines(spark, base_dir).where("kind = 'entity'").select(
        F.col("role").alias("team_position"), F.col("champion_key").alias("champion_name"), "description", "tags")
    # Labels join the sections, a few per champion and role, before these meet the players.
    sections = recommendation_sections(spark, base_dir).join(labels, ["team_position", "champion_name"], "left")
    return best.join(sections, ["team_position", "main_champion"]).join(
        games, [*PLAYER_ROLE, "champion_name"], "left").select(
        *PLAYER_ROLE, "section", "rank", "main_champion", "champion_name", F.coalesce("player_games", F.lit(0)).alias("player_games"),
        F.coalesce("description", F.lit("")).alias("description"), F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def pool_counter_picks(spark: SparkSession, base_dir: str, k: int = 3, min_games: int = 1) -> DataFrame:
    """For every player, role and lane opponent: the k champions of the player's own that win most against it.

    A player's own champions are those with at least `min_games` games in the role.
    Win rates against the opponent are over all players. The opponent's champion is
    taken, so it is never a pick.
    """
    pool = participants(spark, base_dir).dropna(subset=["puuid", "champion_name"]).groupBy(*PLAYER_ROLE, "champion_name").agg(
        F.count("*").alias("player_games"), (100.0 * F.count_if("win") / F.count("*")).alias("player_win_rate")).where(
        F.col("player_games") >= min_games)
    against = stored_once(player_jobs.matchup_stats(spark, base_dir).where(
        "win_rate IS NOT NULL AND champion_name != opp_champion_name"), "matchups")
    numbers = against.select("team_position", "champion_name").distinct().withColumn("number", F.row_number().over(
        Window.partitionBy("team_position").orderBy("champion_name")))
    # Per role and opponent, the figures of the role's champions stand in two arrays at the champion's number.
    figures = against.join(F.broadcast(numbers), ["team_position", "champion_name"]).groupBy(
        "team_position", "opp_champion_name").agg(F.map_from_entries(F.collect_list(
            F.struct("number", F.struct("win_rate", "number_of_games")))).alias("cells"))
    in_order = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("cells"))), lambda n: F.try_element_at("cells", n))
    figures = figures.withColumn("cells", in_order).select(
        "team_position", "opp_champion_name", "cells.win_rate", "cells.number_of_games")

    # A pool is one short array, so its picks are found in place: the rows for all opponents are never shuffled or sorted.
    pools = pool.join(F.broadcast(numbers), ["team_position", "champion_name"]).groupBy(PLAYER_ROLE).agg(
        F.collect_list(F.struct("number", "champion_name", "player_games", "player_win_rate")).alias("pool"))
    candidates = F.transform("pool", lambda c: F.struct(
        (-F.get("win_rate", c["number"])).alias("order"), (-c["player_games"]).alias("then"), c["champion_name"].alias("champion_name"),
        F.get("number_of_games", c["number"]).alias("matchup_games"), c["player_win_rate"].alias("player_win_rate")))
    picks = F.slice(F.array_sort(F.filter(candidates, lambda c: c["order"].isNotNull())), 1, k)
    return pools.join(F.broadcast(figures), "team_position").select(*PLAYER_ROLE, "opp_champion_name", F.posexplode(picks)).select(
        *PLAYER_ROLE, "opp_champion_name", (F.col("pos") + 1).alias("rank"), "col.champion_name", (-F.col("col.order")).alias("matchup_win_rate"),
        "col.matchup_games", (-F.col("col.then")).alias("player_games"), "col.player_win_rate")


# Reference SQL (DuckDB) used to test the job above.
POOL_COUNTER_PICKS_SQL = f"""
WITH matchups AS ({player_jobs.MATCHUP_STATS_SQL}),
rows AS ({ingest_jobs.MATCH_INGEST_SQL}),
pool AS (
  SELECT puuid, team_position, champion_name, count(*) AS player_games, 100.0 * count(*) FILTER (win) / count(*) AS player_win_rate
  FROM rows WHERE puuid IS NOT NULL AND champion_name IS NOT NULL GROUP BY ALL
), picks AS (
  SELECT p.*, m.opp_champion_name, m.win_rate AS matchup_win_rate, m.number_of_games AS matchup_games, row_number() OVER (
    PARTITION BY puuid, p.team_position, opp_champion_name
    ORDER BY m.win_rate DESC, player_games DESC, p.champion_name)::INTEGER AS rank
  FROM pool p JOIN matchups m ON m.team_position = p.team_position AND m.champion_name = p.champion_name
  WHERE m.win_rate IS NOT NULL AND opp_champion_name <> p.champion_name
)
SELECT puuid, team_position, opp_champion_name, rank, champion_name, matchup_win_rate, matchup_games, player_games, player_win_rate
FROM picks WHERE rank <= 3
"""
