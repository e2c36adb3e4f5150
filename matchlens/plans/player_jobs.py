"""Player-level jobs: profiles, top champions, matchups and recommendations for all players.

Per-player groups are bounded by the number of champions (one aggregate row
per player, champion and role), so windows keyed by player stay small even
for the most active players. Raw participant rows are only ever aggregated
(with map-side combine), never windowed by player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.numeric import pct, ratio, round_half_away, sort_key
from matchlens.operators import ingest, matchups, pairs
from matchlens.plans import aggregation_jobs, ingest_jobs
from matchlens.plans.aggregation_jobs import (
    champion_role_aggregation,
    champion_role_player_aggregation,
)
from matchlens.plans.feature_jobs import SIMILAR_CHAMPIONS_SQL, similar_champions_of
from matchlens.plans.ingest_jobs import accepted_documents, participants
from matchlens.sources.tables import BATCH_TABLE

# Queue types a player profile can be built for, and the queue ids each covers.
QUEUE_TYPES = {
    "draft": [400],
    "ranked_solo_queue": [420],
    "ranked_including_flex": [420, 440],
}
PROFILE_QUEUES = [400, 420, 440]


def _player_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return champion_role_player_aggregation(spark, base_dir)


def player_vs_global_delta(spark: SparkSession, base_dir: str, min_games: int = 1) -> DataFrame:
    """Each player's win rate on a champion-role against the champion's global rate there.

    The global side is the champion x role aggregate, bounded by the champion
    catalogue, so adaptive execution broadcasts it.
    """
    p = _player_rows(spark, base_dir).filter(F.col("total_games_played_in_role") >= min_games)
    g = champion_role_aggregation(spark, base_dir).select(
        "champion_name", "team_position", F.col("win_rate").alias("global_win_rate"))
    return (p.join(g, ["champion_name", "team_position"], "left")
            .select("puuid", "champion_name", "team_position",
                    F.col("total_games_played_in_role").alias("player_games"),
                    F.col("win_rate").alias("player_win_rate"), "global_win_rate",
                    (F.col("win_rate") - F.col("global_win_rate")).alias("delta")))


def representative_champion(spark: SparkSession, base_dir: str, criterion: str = "win_rate",
                            min_games: int = 5) -> DataFrame:
    """Per player and role, every champion whose criterion value is the maximum (all ties)."""
    p = (_player_rows(spark, base_dir)
         .filter((F.col("total_games_per_champion") >= min_games) & F.col(criterion).isNotNull()))
    w = Window.partitionBy("puuid", "team_position")
    best = (p.withColumn("_max", F.max(criterion).over(w))
            .filter(F.col(criterion) == F.col("_max")))
    return best.select("puuid", "team_position", "champion_name",
                       F.col(criterion).cast("double").alias("value"),
                       F.count(F.lit(1)).over(w).cast("int").alias("ties"))


def player_top_champions(spark: SparkSession, base_dir: str, n: int = 3,
                         min_games: int = 5) -> DataFrame:
    """Per player and role, the n most played champions with at least min_games games."""
    p = _player_rows(spark, base_dir).filter(F.col("total_games_played_in_role") >= min_games)
    w = Window.partitionBy("puuid", "team_position").orderBy(
        F.col("total_games_played_in_role").desc(), "champion_name")
    return (p.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("puuid", "team_position", F.col("rank").cast("int"), "champion_name",
                    F.col("total_games_played_in_role").alias("games"), "win_rate"))


def role_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games per (player, role) from participant rows (map-side combined)."""
    return participants(spark, base_dir).groupBy("puuid", "team_position").agg(
        F.count(F.lit(1)).alias("games"))


def most_active_player_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's most played role (ties by role name) and its share of their games."""
    g = role_games(spark, base_dir)
    w = Window.partitionBy("puuid")
    best = Window.partitionBy("puuid").orderBy(F.col("games").desc(), "team_position")
    return (g.withColumn("_total", F.sum("games").over(w))
            .withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
            .select("puuid", "team_position", "games",
                    (F.col("games") / F.col("_total")).alias("share")))


def default_player(spark: SparkSession, base_dir: str) -> tuple[str | None, str | None]:
    """The player with the most games (ties by puuid) and that player's main role.

    Used as the default subject of the single-player queries; one row reaches
    the driver.
    """
    m = most_active_player_role(spark, base_dir)
    total = role_games(spark, base_dir).groupBy("puuid").agg(F.sum("games").alias("_all"))
    row = (m.join(total, "puuid").orderBy(F.col("_all").desc(), "puuid")
           .select("puuid", "team_position").first())
    return (row[0], row[1]) if row else (None, None)


def profile_rows(spark: SparkSession, base_dir: str, puuid: str, role: str,
                 queue_ids) -> DataFrame:
    """Participant rows of one player in one role over the given queues."""
    return (participants(spark, base_dir, tuple(queue_ids))
            .filter((F.col("puuid") == puuid) & (F.col("team_position") == role)))


def single_player_profile(spark: SparkSession, base_dir: str, puuid: str | None = None,
                          role: str | None = None, queue_type: str = "ranked_solo_queue",
                          min_games: int = 1) -> DataFrame:
    """One player's champions in one role for a queue type, guarded ratios rounded to 4."""
    if puuid is None or role is None:
        puuid, role = default_player(spark, base_dir)
    rows = profile_rows(spark, base_dir, puuid, role, QUEUE_TYPES[queue_type])
    g = rows.groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("win").cast("long")).alias("_wins"),
        F.avg("kills").alias("avg_kills"), F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"),
        F.sum("kills").alias("_k"), F.sum("deaths").alias("_d"), F.sum("assists").alias("_a"))
    everything = Window.partitionBy()
    out = g.select(
        "champion_name", "games",
        round_half_away(pct(F.col("_wins"), F.col("games")), 4).alias("win_rate"),
        round_half_away(F.col("avg_kills"), 4).alias("avg_kills"),
        round_half_away(F.col("avg_deaths"), 4).alias("avg_deaths"),
        round_half_away(F.col("avg_assists"), 4).alias("avg_assists"),
        round_half_away(ratio(F.col("_k") + F.col("_a"), F.col("_d")), 4).alias("kda"),
        round_half_away(pct(F.col("games"), F.sum("games").over(everything)), 4)
        .alias("share_of_games"))
    return out.filter(F.col("games") >= min_games)


def player_queue_eligibility(spark: SparkSession, base_dir: str, puuid: str | None = None,
                             role: str | None = None, min_games: int = 1) -> DataFrame:
    """Queue types for which each of a player's champions has enough games."""
    if puuid is None or role is None:
        puuid, role = default_player(spark, base_dir)
    rows = profile_rows(spark, base_dir, puuid, role, PROFILE_QUEUES)
    g = rows.groupBy("champion_name").agg(
        *[F.count_if(F.col("queue_id") == q).alias(f"q{q}") for q in PROFILE_QUEUES])
    m = F.lit(min_games)
    types = F.array(
        F.struct(F.lit("Ranked Solo Queue").alias("queue_type"), (F.col("q420") >= m).alias("ok"),
                 F.col("q420").alias("games")),
        F.struct(F.lit("Ranked Including Flex").alias("queue_type"),
                 ((F.col("q420") >= m) | (F.col("q440") >= m)).alias("ok"),
                 (F.col("q420") + F.col("q440")).alias("games")),
        F.struct(F.lit("Draft").alias("queue_type"), (F.col("q400") >= m).alias("ok"),
                 F.col("q400").alias("games")),
        F.struct(F.lit("All Queues").alias("queue_type"),
                 ((F.col("q400") + F.col("q420") + F.col("q440")) >= m).alias("ok"),
                 (F.col("q400") + F.col("q420") + F.col("q440")).alias("games")))
    return (g.select("champion_name", F.explode(types).alias("t")).filter(F.col("t.ok"))
            .select(F.col("t.queue_type").alias("queue_type"), "champion_name",
                    F.col("t.games").cast("long").alias("games")))


def matchup_stats(spark: SparkSession, base_dir: str, min_games: int = 10,
                  patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    """Head-to-head games, wins and win rate per role, champion and opposing champion."""
    return matchups.matchup_stats(accepted_documents(spark, base_dir, patch=patch, table=table), min_games).select(
        "team_position", "champion_name", "opp_champion_name", "number_of_games", "wins",
        "win_rate")


def counter_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lane opponent per participant; mean win and games per champion_role vs opponent."""
    return matchups.counter_stats(accepted_documents(spark, base_dir))


def counter_matrices(spark: SparkSession, base_dir: str, role: str) -> tuple[DataFrame, DataFrame]:
    """Win-rate and game-count matrices of one role: a row per name_role, a column per opponent.

    The opponent list is collected first (bounded by the champion catalogue) so
    the pivot has an explicit value list.
    """
    stats = counter_stats_job(spark, base_dir).filter(F.col("name_role").endswith("_" + role))
    opponents = sorted(r[0] for r in stats.select("opp_champion_name").distinct().collect())
    win = stats.groupBy("name_role").pivot("opp_champion_name", opponents).agg(F.first("win_rate"))
    games = stats.groupBy("name_role").pivot("opp_champion_name", opponents).agg(
        F.first("number_of_games"))
    return win, games


def counter_matrix_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counter matrices of all roles, one matrix row per champion with its cells as arrays.

    All rows of a role share the sorted list `opponents`; a cell is NULL where the
    two never met. Lists are as long as the champion catalogue at most.
    """
    met = matchups.lane_opponents(accepted_documents(spark, base_dir)).select(
        "team_position", F.concat("champion_name", F.lit("_"), "team_position").alias("name_role"),
        "opp_champion_name", "win").dropna(subset=["name_role", "opp_champion_name"])
    cells = met.groupBy("team_position", "name_role", "opp_champion_name").agg(
        F.avg(F.col("win").cast("int")).alias("win_rate"), F.count(F.lit(1)).alias("number_of_games"))
    opponents = cells.groupBy("team_position").agg(F.sort_array(F.collect_set("opp_champion_name")).alias("opponents"))
    rows = cells.groupBy("team_position", "name_role").agg(F.map_from_entries(F.collect_list(F.struct(
        "opp_champion_name", F.struct("win_rate", "number_of_games")))).alias("cells"))

    def values(field: str) -> Column:
        return F.transform("opponents", lambda o: F.try_element_at("cells", o)[field])

    return rows.join(opponents, "team_position").select(
        "team_position", "name_role", "opponents", values("win_rate").alias("win_rates"),
        values("number_of_games").alias("game_counts"))


def matchup_profiles(cells: DataFrame) -> DataFrame:
    """One value per champion and opponent: its z-scored win rate, else that of the opposite matchup, else 0.

    Opponents without rows of their own get a profile too.
    """
    row = Window.partitionBy("team_position", "champion_name")
    sd = F.stddev_samp("win_rate").over(row)
    z = F.when(sd > 0, (F.col("win_rate") - F.avg("win_rate").over(row)) / sd)
    own = cells.select("team_position", "champion_name", F.col("opp_champion_name").alias("feature"), z.alias("z"))
    opposite = own.select("team_position", F.col("feature").alias("champion_name"),
                          F.col("champion_name").alias("feature"), F.col("z").alias("opposite_z"))
    return (own.unionByName(opposite, allowMissingColumns=True)
            .groupBy("team_position", "champion_name", "feature")
            .agg(F.coalesce(F.max("z"), F.max("opposite_z"), F.lit(0.0)).alias("value")))


def counter_pick_alternatives(spark: SparkSession, base_dir: str, min_games: int = 10) -> DataFrame:
    """For every champion in a role, the three champions whose matchup profile differs most."""
    cells = matchup_stats(spark, base_dir, min_games).filter(F.col("number_of_games") >= min_games)
    profiles = pairs.unit_length(pairs.with_presence(matchup_profiles(cells)))
    distances = pairs.dot_products(profiles, "cosine").withColumn(
        "cosine_distance", 1 - F.coalesce("cosine", F.lit(0.0)))
    return pairs.ranked(distances, "cosine_distance", 3, descending=True).select(
        "team_position", "champion_name", "rank", F.col("other_champion").alias("alternative"), "cosine_distance")


def co_play_recommendation(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Players of X also play: champions with the highest weighted support among X's players.

    A player's weight for X is ln(1 + games on X) normalised over X's players.
    The pairing is a join of each player's champion rows with the same
    player's other rows in the role, bounded by the champions one player plays.
    """
    p = _player_rows(spark, base_dir).select(
        "puuid", "team_position", "champion_name",
        F.col("total_games_played_in_role").alias("games"))
    x = p.withColumn("_w", F.log1p("games"))
    # Per-champion totals by aggregation (one row per champion and role), not a
    # window: a popular champion's players never have to meet in one task.
    totals = x.groupBy("team_position", "champion_name").agg(F.sum("_w").alias("_total"))
    x = (x.join(totals, ["team_position", "champion_name"])
         .withColumn("weight", F.col("_w") / F.col("_total")))
    y = p.select("puuid", "team_position", F.col("champion_name").alias("also_played"),
                 F.col("games").alias("other_games"))
    together = (x.join(y, ["puuid", "team_position"])
             .filter(F.col("champion_name") != F.col("also_played")))
    agg = together.groupBy("team_position", "champion_name", "also_played").agg(
        F.sum("weight").alias("weighted_score"),
        F.count_distinct("puuid").alias("players"),
        F.avg("other_games").alias("avg_games"))
    w = Window.partitionBy("team_position", "champion_name").orderBy(
        sort_key(F.col("weighted_score")).desc(), "also_played")
    return (agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("team_position", "champion_name", F.col("rank").cast("int"), "also_played",
                    "weighted_score", "players", "avg_games"))


def profile_features(df: DataFrame) -> list[str]:
    """Numeric columns of the player aggregate used as playstyle features."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("double", "long", "integer")
            and f.name not in ("total_games_played_in_role", "champion_id")]


def profile_feature_names(spark: SparkSession, base_dir: str) -> list[str]:
    """The playstyle features of a player profile, in vector order."""
    return profile_features(_player_rows(spark, base_dir))


def standardized_profiles(spark: SparkSession, base_dir: str, min_games: int = 5) -> DataFrame:
    """Player-champion profiles with >= min_games games and their per-role z-score vectors."""
    p = _player_rows(spark, base_dir)
    feats = profile_features(p)
    g = p.filter(F.col("total_games_played_in_role") >= min_games)
    vals = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feats}
    # Role means and deviations by aggregation (five rows), joined back: a
    # role's profiles are never gathered into one task.
    stats = g.groupBy("team_position").agg(
        *[F.avg(v).alias(f"_m_{c}") for c, v in vals.items()],
        *[F.stddev_pop(v).alias(f"_s_{c}") for c, v in vals.items()])

    def z(c: str) -> Column:
        sd = F.col(f"_s_{c}")
        return F.when(sd > 0, (vals[c] - F.col(f"_m_{c}")) / sd).otherwise(F.lit(0.0))

    return (g.join(F.broadcast(stats), "team_position")
            .select("team_position", "puuid", "champion_name",
                    F.array(*[z(c) for c in feats]).alias("vec")))


def similar_playstyle_players(spark: SparkSession, base_dir: str, puuid: str | None = None,
                              champion: str | None = None, role: str | None = None,
                              min_games: int = 5, k: int = 3, top_rows: int = 100) -> DataFrame:
    """Champions favoured by the profiles most similar to one player's champion in a role.

    Means and deviations of the role's global rows (one row) and the player's
    target row reach the driver; the similarity of every global row is then a
    column expression, and the global top rows are a distributed top-k.
    """
    p = _player_rows(spark, base_dir)
    if puuid is None or role is None:
        puuid, role = default_player(spark, base_dir)
    mine = p.filter((F.col("puuid") == puuid) & (F.col("team_position") == role))
    if champion is None:
        first = mine.orderBy(F.col("total_games_played_in_role").desc(), "champion_name").first()
        champion = first["champion_name"] if first else None
    feats = profile_features(p)
    glob = p.filter((F.col("team_position") == role)
                    & (F.col("total_games_played_in_role") >= min_games))
    vals = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feats]
    stats = glob.select(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)],
                        *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(vals)]).first()
    target = mine.filter(F.col("champion_name") == champion).select(*vals).first()
    schema = "rank int, champion_name string, mean_similarity double, rows bigint"
    if target is None or stats is None:
        return spark.createDataFrame([], schema)
    means = [stats[f"m{i}"] or 0.0 for i in range(len(feats))]
    sds = [stats[f"s{i}"] or 0.0 for i in range(len(feats))]
    t = [((target[i] - means[i]) / sds[i]) if sds[i] > 0 else 0.0 for i in range(len(feats))]
    zs = [F.when(F.lit(sds[i]) > 0, (vals[i] - F.lit(means[i])) / F.lit(sds[i])).otherwise(0.0)
          for i in range(len(feats))]
    dot = sum((zs[i] * F.lit(t[i]) for i in range(len(feats))), F.lit(0.0))
    norm = F.sqrt(sum((zs[i] * zs[i] for i in range(len(feats))), F.lit(0.0)))
    tnorm = sum(v * v for v in t) ** 0.5
    sim = F.try_divide(dot, norm * F.lit(tnorm))
    top = (glob.select("puuid", "champion_name", sim.alias("similarity"))
           .orderBy(sort_key(F.col("similarity")).desc_nulls_last(), "puuid", "champion_name")
           .limit(top_rows))
    g = (top.groupBy("champion_name").agg(F.avg("similarity").alias("mean_similarity"),
                                          F.count(F.lit(1)).alias("rows"))
         .filter(F.col("rows") >= 3))
    w = Window.orderBy(sort_key(F.col("mean_similarity")).desc(), "champion_name")
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "champion_name", "mean_similarity", "rows"))


def recommend_all(player: DataFrame, similar: DataFrame, seeds_per_player: int = 3,
                  min_games: int = 5, top_n: int = 10) -> DataFrame:
    """Recommendations for every (player, role) from their most played champions.

    `similar` (champion x role similarity lists) is bounded by the catalogue;
    seed and candidate tables are a few rows per player and role.
    """
    seed_w = Window.partitionBy("puuid", "team_position").orderBy(
        F.col("total_games_played_in_role").desc(), "champion_name")
    seeds = (player.filter(F.col("total_games_played_in_role") >= min_games)
             .withColumn("seed_rank", F.row_number().over(seed_w))
             .filter(F.col("seed_rank") <= seeds_per_player)
             .select("puuid", "team_position", F.col("champion_name").alias("seed"), "seed_rank"))
    seed_lists = seeds.groupBy("puuid", "team_position").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seed_rank", "seed"))),
                    lambda s: s["seed"]).alias("seeds"))
    cands = (seeds.join(similar.select("team_position", F.col("champion_name").alias("seed"),
                                       F.col("similar_champion").alias("champion_name"),
                                       "similarity"), ["team_position", "seed"])
             .join(seeds.select("puuid", "team_position", F.col("seed").alias("champion_name")),
                   ["puuid", "team_position", "champion_name"], "left_anti"))
    best = Window.partitionBy("puuid", "team_position", "champion_name").orderBy(
        sort_key(F.col("similarity")).desc(), "seed_rank")
    dedup = (cands.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
             .select("puuid", "team_position", "champion_name",
                     F.col("similarity").alias("score"), F.col("seed").alias("source")))
    rank_w = Window.partitionBy("puuid", "team_position").orderBy(sort_key(F.col("score")).desc(),
                                                                  "champion_name")
    ranked = dedup.withColumn("rank", F.row_number().over(rank_w)).filter(F.col("rank") <= top_n)
    mine = player.select("puuid", "team_position", "champion_name",
                         F.col("win_rate").alias("player_win_rate"),
                         F.col("total_games_played_in_role").alias("player_games"))
    return (ranked.join(mine, ["puuid", "team_position", "champion_name"], "left")
            .join(seed_lists, ["puuid", "team_position"])
            .select("puuid", "team_position", F.col("rank").cast("int"), "champion_name", "score",
                    "source", "player_win_rate", "player_games", "seeds"))


def recommend_all_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-10 recommendations for every player and role at once."""
    return recommend_all(_player_rows(spark, base_dir),
                         similar_champions_of(champion_role_aggregation(spark, base_dir)))


def recommendation_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested JSON payload per player and role: seeds, recommendations, win rates.

    Each recommendation carries its parsed entity label (description, tags)
    and its cluster with the cluster's label when those exist.
    """
    from matchlens.plans.cluster_jobs import assignment
    from matchlens.plans.label_jobs import parse_label_lines

    labels = parse_label_lines(spark, base_dir)
    entity = labels.filter(F.col("kind") == "entity").select(
        F.col("role").alias("team_position"), F.col("champion_key").alias("champion_name"),
        F.col("description"), F.col("tags"))
    cluster_labels = labels.filter(F.col("kind") == "cluster").select(
        F.col("role").alias("team_position"), "cluster",
        F.col("description").alias("cluster_description"), F.col("tags").alias("cluster_tags"))
    recs = (recommend_all_players(spark, base_dir)
            .join(entity, ["team_position", "champion_name"], "left")
            .join(assignment(spark, base_dir), ["team_position", "champion_name"], "left")
            .join(cluster_labels, ["team_position", "cluster"], "left"))
    item = F.struct("rank", "champion_name", "score", "source", "player_win_rate", "player_games",
                    "description", "tags", "cluster", "cluster_description", "cluster_tags")
    return (recs.groupBy("puuid", "team_position")
            .agg(F.first("seeds").alias("seeds"),
                 F.array_sort(F.collect_list(item)).alias("recommendations"))
            .select("puuid", "team_position",
                    F.to_json(F.struct("puuid", F.col("team_position").alias("role"), "seeds",
                                       "recommendations"),
                              {"ignoreNullFields": "false"}).alias("payload")))



# Reference SQL (DuckDB) used to test the jobs above.
MOST_ACTIVE_PLAYER_ROLE_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, g AS (SELECT puuid, team_position, count(*) AS games FROM participants GROUP BY ALL)
SELECT puuid, team_position, games, share FROM (
  SELECT *, games / sum(games) OVER (PARTITION BY puuid) AS share,
    row_number() OVER (PARTITION BY puuid ORDER BY games DESC, team_position) AS r FROM g
) WHERE r = 1
"""

PLAYER_TOP_CHAMPIONS_SQL = """
SELECT puuid, team_position, rank::INTEGER AS rank, champion_name, games, win_rate FROM (
  SELECT puuid, team_position, champion_name, total_games_played_in_role AS games, win_rate,
    row_number() OVER (PARTITION BY puuid, team_position
                       ORDER BY total_games_played_in_role DESC, champion_name) AS rank
  FROM (""" + aggregation_jobs.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL + """) player_rows
  WHERE total_games_played_in_role >= 5
) WHERE rank <= 3
"""

PLAYER_VS_GLOBAL_DELTA_SQL = """
SELECT p.puuid, p.champion_name, p.team_position, p.total_games_played_in_role AS player_games,
  p.win_rate AS player_win_rate, g.win_rate AS global_win_rate, p.win_rate - g.win_rate AS delta
FROM (""" + aggregation_jobs.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL + """) p
LEFT JOIN (""" + aggregation_jobs.CHAMPION_ROLE_AGGREGATION_SQL + """) g
  ON p.champion_name = g.champion_name AND p.team_position = g.team_position
WHERE p.total_games_played_in_role >= 1
"""

MATCHUP_STATS_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, d AS (SELECT DISTINCT match_id, team_id, team_position, champion_name, win FROM participants)
SELECT a.team_position, a.champion_name, b.champion_name AS opp_champion_name,
  count(*) AS number_of_games, sum(a.win::INTEGER) AS wins,
  CASE WHEN count(*) >= 10 THEN 100.0 * sum(a.win::INTEGER) / count(*) END AS win_rate
FROM d a JOIN d b ON a.match_id = b.match_id AND a.team_position = b.team_position
  AND a.team_id <> b.team_id
GROUP BY ALL
"""

COUNTER_STATS_JOB_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, g AS (
  SELECT *, count(*) OVER (PARTITION BY match_id, team_position) AS n,
    row_number() OVER (PARTITION BY match_id, team_position ORDER BY participant_id) AS i
  FROM participants
), o AS (
  SELECT a.champion_name || '_' || a.team_position AS name_role,
    CASE WHEN a.n = 2 THEN b.champion_name ELSE 'Opp Champ Error' END AS opp_champion_name,
    a.win
  FROM g a LEFT JOIN g b ON a.n = 2 AND a.match_id = b.match_id
    AND a.team_position = b.team_position AND a.i <> b.i
)
SELECT name_role, opp_champion_name, count(*) AS number_of_games, avg(win::INTEGER) AS win_rate
FROM o GROUP BY ALL
"""

CO_PLAY_RECOMMENDATION_SQL = """
WITH p AS (
  SELECT puuid, team_position, champion_name, total_games_played_in_role AS games
  FROM (""" + aggregation_jobs.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL + """) player_rows
), x AS (
  SELECT *, ln(1 + games) / sum(ln(1 + games)) OVER (PARTITION BY team_position, champion_name)
    AS weight FROM p
), agg AS (
  SELECT x.team_position, x.champion_name, y.champion_name AS also_played,
    sum(x.weight) AS weighted_score, count(DISTINCT x.puuid) AS players,
    avg(y.games) AS avg_games
  FROM x JOIN p y ON x.puuid = y.puuid AND x.team_position = y.team_position
    AND x.champion_name <> y.champion_name
  GROUP BY ALL
)
SELECT team_position, champion_name, rank::INTEGER AS rank, also_played, weighted_score,
  players, avg_games FROM (
  SELECT *, row_number() OVER (PARTITION BY team_position, champion_name
                               ORDER BY round(weighted_score, 10) DESC, also_played) AS rank FROM agg
) WHERE rank <= 3
"""

REPRESENTATIVE_CHAMPION_SQL = """
WITH p AS (
  SELECT * FROM (""" + aggregation_jobs.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL + """) player_rows
  WHERE total_games_per_champion >= 5 AND win_rate IS NOT NULL
), best AS (
  SELECT *, max(win_rate) OVER (PARTITION BY puuid, team_position) AS top FROM p
)
SELECT puuid, team_position, champion_name, win_rate AS value,
  (count(*) OVER (PARTITION BY puuid, team_position))::INTEGER AS ties
FROM best WHERE win_rate = top
"""

RECOMMEND_ALL_PLAYERS_SQL = (
    "WITH p AS (SELECT * FROM (" + aggregation_jobs.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL
    + ") player_rows),\n"
    "similar_list AS (SELECT * FROM (" + SIMILAR_CHAMPIONS_SQL + ") similar_rows),\n"
    """seeds AS (
  SELECT * FROM (
    SELECT puuid, team_position, champion_name AS seed,
      row_number() OVER (PARTITION BY puuid, team_position
                         ORDER BY total_games_played_in_role DESC, champion_name) AS seed_rank
    FROM p WHERE total_games_played_in_role >= 5
  ) WHERE seed_rank <= 3
), seed_lists AS (
  SELECT puuid, team_position, list(seed ORDER BY seed_rank) AS seeds FROM seeds GROUP BY ALL
), cands AS (
  SELECT s.puuid, s.team_position, m.similar_champion AS champion_name, m.similarity,
    s.seed, s.seed_rank
  FROM seeds s JOIN similar_list m ON m.team_position = s.team_position AND m.champion_name = s.seed
  WHERE NOT EXISTS (SELECT 1 FROM seeds x WHERE x.puuid = s.puuid
                    AND x.team_position = s.team_position AND x.seed = m.similar_champion)
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid, team_position, champion_name
                                 ORDER BY round(similarity, 10) DESC, seed_rank) AS r FROM cands
  ) WHERE r = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY puuid, team_position
                               ORDER BY round(similarity, 10) DESC, champion_name) AS rank FROM best
)
SELECT r.puuid, r.team_position, r.rank::INTEGER AS rank, r.champion_name,
  r.similarity AS score, r.seed AS source, p.win_rate AS player_win_rate,
  p.total_games_played_in_role AS player_games, l.seeds
FROM ranked r
LEFT JOIN p ON p.puuid = r.puuid AND p.team_position = r.team_position
  AND p.champion_name = r.champion_name
JOIN seed_lists l ON l.puuid = r.puuid AND l.team_position = r.team_position
WHERE r.rank <= 10
""")

# The default subject of the single-player queries: the player with the most
# games (ties by puuid) and that player's most played role (ties by role name).
_DEFAULT_PLAYER_SQL = """
, role_games AS (SELECT puuid, team_position, count(*) AS games FROM participants GROUP BY ALL),
subject AS (
  SELECT puuid, team_position FROM (
    SELECT puuid, team_position, sum(games) OVER (PARTITION BY puuid) AS total,
      row_number() OVER (PARTITION BY puuid ORDER BY games DESC, team_position) AS r
    FROM role_games
  ) WHERE r = 1 ORDER BY total DESC, puuid LIMIT 1
)
"""

SINGLE_PLAYER_PROFILE_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + _DEFAULT_PLAYER_SQL + """
, mine AS (SELECT p.* FROM participants p JOIN subject s ON p.puuid = s.puuid
           AND p.team_position = s.team_position),
g AS (SELECT champion_name, count(*) AS games, sum(win::INTEGER) AS wins, avg(kills) AS k,
        avg(deaths) AS d, avg(assists) AS a, sum(kills) AS sk, sum(deaths) AS sd,
        sum(assists) AS sa FROM mine GROUP BY champion_name)
SELECT champion_name, games, round(100.0 * wins / games, 4) AS win_rate,
  round(k, 4) AS avg_kills, round(d, 4) AS avg_deaths, round(a, 4) AS avg_assists,
  CASE WHEN sd <> 0 THEN round((sk + sa) / sd, 4) END AS kda,
  round(100.0 * games / sum(games) OVER (), 4) AS share_of_games
FROM g WHERE games >= 1
"""

PLAYER_QUEUE_ELIGIBILITY_SQL = ingest_jobs.ACCEPTED_PROFILE_MATCHES_SQL + """
, ranked_rows AS (SELECT * FROM participants WHERE queue_id = 420)
""" + _DEFAULT_PLAYER_SQL.replace("FROM participants GROUP BY ALL",
                                  "FROM ranked_rows GROUP BY ALL") + """
, g AS (
  SELECT champion_name, count(*) FILTER (WHERE queue_id = 400) AS q400,
    count(*) FILTER (WHERE queue_id = 420) AS q420, count(*) FILTER (WHERE queue_id = 440) AS q440
  FROM participants p JOIN subject s ON p.puuid = s.puuid AND p.team_position = s.team_position
  GROUP BY champion_name
)
SELECT 'Ranked Solo Queue' AS queue_type, champion_name, q420 AS games FROM g WHERE q420 >= 1
UNION ALL SELECT 'Ranked Including Flex', champion_name, q420 + q440 FROM g
  WHERE q420 >= 1 OR q440 >= 1
UNION ALL SELECT 'Draft', champion_name, q400 FROM g WHERE q400 >= 1
UNION ALL SELECT 'All Queues', champion_name, q400 + q420 + q440 FROM g
  WHERE q400 + q420 + q440 >= 1
"""


def write_counter_matrices(spark: SparkSession, base_dir: str, out_dir: str,
                           mode: str = "errorifexists") -> None:
    """Per role, the win-rate and game-count matrices as CSV with a header."""
    for role in ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"):
        win, games = counter_matrices(spark, base_dir, role)
        win.write.mode(mode).option("header", True).csv(f"{out_dir}/{role}/win_rate")
        games.write.mode(mode).option("header", True).csv(f"{out_dir}/{role}/games")
