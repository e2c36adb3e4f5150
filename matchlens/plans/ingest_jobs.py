"""Ingest jobs: the participant and team tables and the row triage report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import ingest
from matchlens.sources import batch_files
from matchlens.sources.silver import silver
from matchlens.sources.tables import BATCH_TABLE, read_table

MATCH_INGEST_COLUMNS = [
    "match_id", "participant_id", "team_id", "puuid", "handle_name", "champion_id",
    "champion_name", "team_position", "individual_position", "win", "kills", "deaths",
    "assists", "time_played", "total_damage_dealt_to_champions", "gold_earned",
    "total_minions_killed", "neutral_minions_killed", "vision_score", "first_blood_kill",
    "summoner1_id", "summoner2_id", "item0", "item1", "item2", "item3", "item4", "item5",
    "kill_participation", "earliest_dragon_takedown", "game_version", "game_creation",
]
# Challenge keys promoted to plain columns of the participant table view.
PROMOTED_CHALLENGES = {"kill_participation": "challenges_kill_participation",
                       "earliest_dragon_takedown": "challenges_earliest_dragon_takedown"}


def all_participants(spark: SparkSession, base_dir: str,
                     queue_ids=(ingest.RANKED_SOLO_QUEUE,),
                     patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    """Every participant of the accepted documents, blank roles included."""
    return ingest.select_matches(silver(spark, base_dir, queue_ids, patch, table).participants,
                                 queue_ids, patch)


def participants(spark: SparkSession, base_dir: str,
                 queue_ids=(ingest.RANKED_SOLO_QUEUE,),
                 patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    """The full participant table: accepted matches, participants with a role."""
    return all_participants(spark, base_dir, queue_ids, patch, table).filter(
        ingest.has_role(F.col("team_position")))


def accepted_documents(spark: SparkSession, base_dir: str,
                       queue_ids=(ingest.RANKED_SOLO_QUEUE,),
                       patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> DataFrame:
    return ingest.select_matches(silver(spark, base_dir, queue_ids, patch, table).documents,
                                 queue_ids, patch)


def teams(spark: SparkSession, base_dir: str, queue_ids=(ingest.RANKED_SOLO_QUEUE,),
          patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    return ingest.select_matches(silver(spark, base_dir, queue_ids, patch).teams,
                                 queue_ids, patch)


def match_ingest(spark: SparkSession, base_dir: str, queue_id: int = ingest.RANKED_SOLO_QUEUE,
                 patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    """Validated, deduplicated participants of current-patch ranked matches."""
    cols = [F.col(PROMOTED_CHALLENGES[c]).alias(c) if c in PROMOTED_CHALLENGES else F.col(c)
            for c in MATCH_INGEST_COLUMNS]
    return participants(spark, base_dir, (queue_id,), patch).select(*cols)


def match_teams(spark: SparkSession, base_dir: str, queue_id: int = ingest.RANKED_SOLO_QUEUE,
                patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    """One row per accepted match and side with first-objective flags and counts."""
    cols = ["match_id", "team_id", "win"]
    for o in ingest.SNAKE_OBJECTIVES:
        cols += [f"{o}_first", f"{o}_kills"]
    return teams(spark, base_dir, (queue_id,), patch).select(*cols)


def raw_row_triage(spark: SparkSession, base_dir: str, queue_id: int = ingest.RANKED_SOLO_QUEUE,
                   patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    """Rows of each batch file accepted, duplicated or rejected, by reason."""
    statuses = ingest.row_status(silver(spark, base_dir, (queue_id,), patch).statuses,
                                 (queue_id,), patch)
    return statuses.groupBy("batch_file", "status").agg(F.count(F.lit(1)).alias("rows"))


def quarantine(spark: SparkSession, base_dir: str, queue_id: int = ingest.RANKED_SOLO_QUEUE,
               patch: str = ingest.CURRENT_PATCH) -> DataFrame:
    """Rejected raw rows with their reason, in the collector's failure-log shape."""
    statuses = ingest.row_status(silver(spark, base_dir, (queue_id,), patch).statuses,
                                 (queue_id,), patch)
    return (statuses.filter(F.col("status").isin(ingest.REJECT_STATUSES))
            .select(F.lit("match_data").alias("req_type"),
                    F.col("match_id").alias("request_id"),
                    F.col("status").alias("error_msg"), "batch_file", "ingested_at"))


def write_ingest_tables(spark: SparkSession, base_dir: str, out_dir: str,
                        queue_id: int = ingest.RANKED_SOLO_QUEUE,
                        patch: str = ingest.CURRENT_PATCH, mode: str = "errorifexists") -> None:
    """Write participants (by patch and role), teams (by patch) and the quarantine log.

    The tables are a pure function of the input, so a rerun with
    mode="overwrite" leaves them unchanged; the default refuses to replace them.
    """
    (participants(spark, base_dir, (queue_id,), patch).drop("team_rows")
     .write.mode(mode).partitionBy("patch", "role_key").parquet(f"{out_dir}/participants"))
    (teams(spark, base_dir, (queue_id,), patch)
     .write.mode(mode).partitionBy("patch").parquet(f"{out_dir}/teams"))
    quarantine(spark, base_dir, queue_id, patch).write.mode(mode).json(
        f"{out_dir}/quarantine")


def snake_case_batch_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw batch row with all JSON keys of its document renamed to snake_case."""
    raw = ingest.spread_for_parsing(read_table(spark, base_dir, "match_batches"))
    return batch_files.snake_case_rewrite(raw)


def write_snake_case_batches(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The rewritten rows as one CSV file per input batch file, under the same name in the new folder `out_dir`."""
    batch_files.write_named_files(snake_case_batch_rewrite(spark, base_dir), "batch_file", out_dir)


# Reference SQL (DuckDB, over the input tables as views) used to test the jobs above.
# Common part: raw row statuses, the chosen copy of each accepted match, its
# participants (all, and with a role) and teams.
_ACCEPTED_MATCHES_TEMPLATE = r"""
WITH checked AS (
  SELECT match_id, batch_file, ingested_at, match_data, try(match_data::JSON) AS doc,
    CASE
      WHEN match_data IS NULL THEN 'null'
      WHEN length(regexp_replace(match_data, '^\s+|\s+$', '', 'g')) <= 10 THEN 'short'
      WHEN regexp_matches(match_data, 'Patch Error: Patch \d+(\.\d+)?') THEN 'patch_error'
      WHEN try(match_data::JSON) IS NULL THEN 'malformed'
      WHEN json_type(try(match_data::JSON)) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(try(match_data::JSON), '$.info.participants'), '') <> 'ARRAY'
        THEN 'malformed'
      WHEN coalesce(json_type(try(match_data::JSON), '$.info.queueId'), '') NOT IN ('UBIGINT', 'BIGINT')
        OR (try(match_data::JSON)->>'$.info.queueId')::BIGINT NOT IN ({queues}) THEN 'wrong_queue'
      WHEN NOT coalesce(starts_with(try(match_data::JSON)->>'$.info.gameVersion', '15.6.'), FALSE)
        THEN 'wrong_patch'
      ELSE 'pass'
    END AS status
  FROM match_batches
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at, batch_file) AS copy_no
  FROM checked WHERE status = 'pass'
),
accepted AS (SELECT match_id, batch_file, ingested_at, doc FROM ranked WHERE copy_no = 1),
all_participants AS (
  SELECT a.match_id, a.doc, u.p
  FROM accepted a, unnest(json_extract(a.doc, '$.info.participants[*]')) AS u(p)
),
participants AS (
  SELECT match_id,
    (p->>'$.participantId')::INTEGER AS participant_id,
    (p->>'$.teamId')::INTEGER AS team_id,
    p->>'$.puuid' AS puuid,
    p->>'$.handleName' AS handle_name,
    (p->>'$.championId')::INTEGER AS champion_id,
    p->>'$.championName' AS champion_name,
    p->>'$.teamPosition' AS team_position,
    p->>'$.individualPosition' AS individual_position,
    p->>'$.lane' AS lane,
    p->>'$.role' AS role,
    (p->>'$.win')::BOOLEAN AS win,
    (p->>'$.kills')::INTEGER AS kills,
    (p->>'$.deaths')::INTEGER AS deaths,
    (p->>'$.assists')::INTEGER AS assists,
    (p->>'$.timePlayed')::INTEGER AS time_played,
    (p->>'$.totalDamageDealtToChampions')::BIGINT AS total_damage_dealt_to_champions,
    (p->>'$.magicDamageDealtToChampions')::BIGINT AS magic_damage_dealt_to_champions,
    (p->>'$.physicalDamageDealtToChampions')::BIGINT AS physical_damage_dealt_to_champions,
    (p->>'$.trueDamageDealtToChampions')::BIGINT AS true_damage_dealt_to_champions,
    (p->>'$.goldEarned')::INTEGER AS gold_earned,
    (p->>'$.totalMinionsKilled')::INTEGER AS total_minions_killed,
    (p->>'$.neutralMinionsKilled')::INTEGER AS neutral_minions_killed,
    (p->>'$.visionScore')::INTEGER AS vision_score,
    (p->>'$.firstBloodKill')::BOOLEAN AS first_blood_kill,
    (p->>'$.summoner1Id')::INTEGER AS summoner1_id,
    (p->>'$.summoner2Id')::INTEGER AS summoner2_id,
    (p->>'$.item0')::INTEGER AS item0, (p->>'$.item1')::INTEGER AS item1,
    (p->>'$.item2')::INTEGER AS item2, (p->>'$.item3')::INTEGER AS item3,
    (p->>'$.item4')::INTEGER AS item4, (p->>'$.item5')::INTEGER AS item5,
    (p->>'$.challenges.killParticipation')::DOUBLE AS kill_participation,
    (p->>'$.challenges.earliestDragonTakedown')::DOUBLE AS earliest_dragon_takedown,
    (p->>'$.challenges.highestChampionDamage')::INTEGER AS highest_champion_damage,
    doc->>'$.info.gameVersion' AS game_version,
    (doc->>'$.info.queueId')::INTEGER AS queue_id,
    make_timestamp(((doc->>'$.info.gameCreation')::BIGINT) * 1000) AS game_creation
  FROM all_participants
  WHERE length(regexp_replace(coalesce(p->>'$.teamPosition', ''), '^\s+|\s+$', '', 'g')) > 0
),
teams AS (
  SELECT a.match_id,
    (t->>'$.teamId')::INTEGER AS team_id,
    (t->>'$.win')::BOOLEAN AS win,
    (t->>'$.objectives.baron.first')::BOOLEAN AS baron_first,
    (t->>'$.objectives.baron.kills')::INTEGER AS baron_kills,
    (t->>'$.objectives.champion.first')::BOOLEAN AS champion_first,
    (t->>'$.objectives.champion.kills')::INTEGER AS champion_kills,
    (t->>'$.objectives.dragon.first')::BOOLEAN AS dragon_first,
    (t->>'$.objectives.dragon.kills')::INTEGER AS dragon_kills,
    (t->>'$.objectives.horde.first')::BOOLEAN AS horde_first,
    (t->>'$.objectives.horde.kills')::INTEGER AS horde_kills,
    (t->>'$.objectives.inhibitor.first')::BOOLEAN AS inhibitor_first,
    (t->>'$.objectives.inhibitor.kills')::INTEGER AS inhibitor_kills,
    (t->>'$.objectives.riftHerald.first')::BOOLEAN AS rift_herald_first,
    (t->>'$.objectives.riftHerald.kills')::INTEGER AS rift_herald_kills,
    (t->>'$.objectives.tower.first')::BOOLEAN AS tower_first,
    (t->>'$.objectives.tower.kills')::INTEGER AS tower_kills
  FROM accepted a, unnest(json_extract(a.doc, '$.info.teams[*]')) AS u(t)
)
"""

# Accepted matches of ranked solo queue, and of the three profile queues.
ACCEPTED_MATCHES_SQL = _ACCEPTED_MATCHES_TEMPLATE.replace("{queues}", "420")
ACCEPTED_PROFILE_MATCHES_SQL = _ACCEPTED_MATCHES_TEMPLATE.replace("{queues}", "400, 420, 440")

MATCH_INGEST_SQL = ACCEPTED_MATCHES_SQL + """
SELECT match_id, participant_id, team_id, puuid, handle_name, champion_id, champion_name,
  team_position, individual_position, win, kills, deaths, assists, time_played,
  total_damage_dealt_to_champions, gold_earned, total_minions_killed, neutral_minions_killed,
  vision_score, first_blood_kill, summoner1_id, summoner2_id, item0, item1, item2, item3,
  item4, item5, kill_participation, earliest_dragon_takedown, game_version, game_creation
FROM participants
"""

RAW_ROW_TRIAGE_SQL = ACCEPTED_MATCHES_SQL + """
SELECT batch_file, status, count(*) AS rows FROM (
  SELECT batch_file, status FROM checked WHERE status <> 'pass'
  UNION ALL
  SELECT batch_file, CASE WHEN copy_no = 1 THEN 'accepted' ELSE 'duplicate' END FROM ranked
) GROUP BY batch_file, status
"""

MATCH_TEAMS_SQL = ACCEPTED_MATCHES_SQL + """
SELECT match_id, team_id, win, baron_first, baron_kills, champion_first, champion_kills,
  dragon_first, dragon_kills, horde_first, horde_kills, inhibitor_first, inhibitor_kills,
  rift_herald_first, rift_herald_kills, tower_first, tower_kills
FROM teams
"""

QUARANTINE_LOG_SQL = ACCEPTED_MATCHES_SQL + """
SELECT 'match_data' AS req_type, match_id AS request_id, status AS error_msg, batch_file,
  ingested_at
FROM checked WHERE status <> 'pass'
"""
