"""Jobs over the aggregate tables of two patches."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import aggregate, ingest
from matchlens.plans import aggregation_jobs, player_jobs
from matchlens.plans.ingest_jobs import accepted_documents
from matchlens.sources.patch_repository import GRANULARITIES, PatchRepository
from matchlens.sources.silver import checkpoint_root
from matchlens.sources.tables import BATCH_TABLE, PRIOR_BATCH_TABLE

PRIOR_PATCH = "15.5"
# The table that holds what was delivered while a patch was current.
PATCH_TABLES = {ingest.CURRENT_PATCH: BATCH_TABLE, PRIOR_PATCH: PRIOR_BATCH_TABLE}


def publish_patch(repository: PatchRepository, base_dir: str, patch: str) -> None:
    """Aggregate one patch from its own batches and store the tables; other patches stay as they are."""
    source = {"patch": patch, "table": PATCH_TABLES[patch]}
    spark = repository.spark
    repository.publish(patch, dict(zip(GRANULARITIES, (
        aggregation_jobs.champion_role_aggregation(spark, base_dir, **source),
        aggregation_jobs.champion_role_player_aggregation(spark, base_dir, **source),
        player_jobs.matchup_stats(spark, base_dir, **source)))))


def _contents(repository: PatchRepository, patch: str, granularity: str) -> DataFrame:
    pairs = granularity == GRANULARITIES[2]
    games, wins = ("number_of_games", "wins") if pairs else ("total_games_played_in_role", "total_wins")
    return repository.table(patch, granularity).groupBy("team_position").agg(
        F.count("*").alias("table_rows"), F.sum(games).cast("long").alias("games"), F.sum(wins).cast("long").alias("wins")
    ).select(F.lit(patch).alias("patch"), F.lit(granularity).alias("granularity"), "team_position", "table_rows", "games", "wins")


def patch_repository_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the aggregate tables of the current patch and the one before, and list what each holds.

    `out_dir` is the repository's folder; without it a new one below the shared folder is used.
    """
    repository = PatchRepository(spark, out_dir or f"{checkpoint_root(spark)}/repository-{uuid.uuid4().hex}")
    for patch in PATCH_TABLES:
        publish_patch(repository, base_dir, patch)
    return reduce(DataFrame.unionByName, (_contents(repository, p, g) for p in PATCH_TABLES for g in GRANULARITIES))


def _banned_shares(spark: SparkSession, base_dir: str, patch: str) -> tuple[DataFrame, int]:
    """Share of a patch's accepted matches, in percent, in which each champion was banned; and how many those are."""
    matches = accepted_documents(spark, base_dir, patch=patch, table=PATCH_TABLES[patch])
    bans = F.flatten(F.filter(F.col("teams.bans"), lambda b: b.isNotNull()))["champion_id"]
    n_matches = matches.count()
    return matches.select(F.explode(F.array_distinct(bans)).alias("champion_id")).groupBy("champion_id").agg(
        (100.0 * F.count("*") / max(n_matches, 1)).alias("ban_rate")), n_matches


def patch_over_patch_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per champion and role: games, win, play and ban rates of the patch before and the current one, and their change.

    A combination that was not played in a patch has no games and no rates there. The
    ban rate belongs to the champion, whatever its role.
    """
    keys = aggregate.ROLE_KEYS
    periods = {"old": PRIOR_PATCH, "new": ingest.CURRENT_PATCH}
    played = reduce(DataFrame.unionByName, (
        aggregation_jobs.champion_role_aggregation(spark, base_dir, patch, PATCH_TABLES[patch]).select(
            F.lit(period).alias("period"), *keys, F.col("total_games_played_in_role").alias("games"), "win_rate",
            F.col("role_play_rate").alias("play_rate")) for period, patch in periods.items()))
    found = played.groupBy(keys).agg(*(F.max(F.when(F.col("period") == period, F.col(c))).alias(f"{period}_{c}")
                                       for period in periods for c in ("games", "win_rate", "play_rate")))
    for period, patch in periods.items():
        shares, n_matches = _banned_shares(spark, base_dir, patch)
        # At most one row for each champion of the catalogue.
        found = found.join(F.broadcast(shares.withColumnRenamed("ban_rate", f"{period}_ban_rate")), "champion_id", "left")
        if n_matches:
            found = found.fillna(0.0, [f"{period}_ban_rate"])
    rates = ("win_rate", "play_rate", "ban_rate")
    return found.select(*keys, *(F.coalesce(f"{p}_games", F.lit(0)).alias(f"{p}_games") for p in periods), *(
        c for r in rates for c in (F.col(f"old_{r}"), F.col(f"new_{r}"), (F.col(f"new_{r}") - F.col(f"old_{r}")).alias(f"{r}_delta"))))


def _prior(sql: str) -> str:
    """Reference SQL of the current patch, for the patch before."""
    return sql.replace("FROM match_batches", "FROM prior_match_batches").replace("'15.6.", f"'{PRIOR_PATCH}.")


def _contents_sql(granularity: str, rows: str, games: str, wins: str) -> str:
    """What a granularity holds for both patches, by its own reference SQL."""
    return " UNION ALL ".join(
        f"SELECT '{patch}' AS patch, '{granularity}' AS granularity, team_position, count(*) AS table_rows, "
        f"sum({games})::BIGINT AS games, sum({wins})::BIGINT AS wins FROM ({sql}) GROUP BY team_position"
        for patch, sql in ((ingest.CURRENT_PATCH, rows), (PRIOR_PATCH, _prior(rows))))


PATCH_REPOSITORY_SQL = " UNION ALL ".join((
    _contents_sql(GRANULARITIES[0], aggregation_jobs.CHAMPION_ROLE_AGGREGATION_SQL, "total_games_played_in_role", "total_wins"),
    _contents_sql(GRANULARITIES[1], aggregation_jobs.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL,
                  "total_games_played_in_role", "total_wins"),
    _contents_sql(GRANULARITIES[2], player_jobs.MATCHUP_STATS_SQL, "number_of_games", "wins")))

PATCH_DELTA_SQL = f"""
WITH new AS ({aggregation_jobs.CHAMPION_ROLE_AGGREGATION_SQL}), old AS ({_prior(aggregation_jobs.CHAMPION_ROLE_AGGREGATION_SQL)}),
new_bans AS ({aggregation_jobs.CHAMPION_BAN_RATES_SQL}), old_bans AS ({_prior(aggregation_jobs.CHAMPION_BAN_RATES_SQL)}),
keys AS (SELECT champion_id, champion_name, team_position FROM new
         UNION SELECT champion_id, champion_name, team_position FROM old)
SELECT k.*, coalesce(o.total_games_played_in_role, 0) AS old_games, coalesce(n.total_games_played_in_role, 0) AS new_games,
  o.win_rate AS old_win_rate, n.win_rate AS new_win_rate, n.win_rate - o.win_rate AS win_rate_delta,
  o.role_play_rate AS old_play_rate, n.role_play_rate AS new_play_rate,
  n.role_play_rate - o.role_play_rate AS play_rate_delta,
  coalesce(ob.ban_rate, 0) AS old_ban_rate, coalesce(nb.ban_rate, 0) AS new_ban_rate,
  coalesce(nb.ban_rate, 0) - coalesce(ob.ban_rate, 0) AS ban_rate_delta
FROM keys k
LEFT JOIN new n ON (n.champion_id, n.champion_name, n.team_position) IS NOT DISTINCT FROM (k.champion_id, k.champion_name, k.team_position)
LEFT JOIN old o ON (o.champion_id, o.champion_name, o.team_position) IS NOT DISTINCT FROM (k.champion_id, k.champion_name, k.team_position)
LEFT JOIN new_bans nb ON nb.champion_id = k.champion_id
LEFT JOIN old_bans ob ON ob.champion_id = k.champion_id
"""
