"""Data-quality checks over accepted match documents and the participant table."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.text import trim_ws
from matchlens.operators import ingest
from matchlens.plans import ingest_jobs
from matchlens.plans.ingest_jobs import accepted_documents, participants
from matchlens.sources.match_schema import (
    CHALLENGE_COLUMNS,
    CHALLENGE_FIELDS,
    PARTICIPANT_COLUMNS,
    PARTICIPANT_FIELDS,
)
from matchlens.sources.tables import read_table


def match_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of global data-quality counts over accepted documents (blank roles kept).

    Participant conditions are counted inside each document with higher-order
    functions, so the whole summary is one narrow scan plus a global sum.
    """
    d = accepted_documents(spark, base_dir).select(
        ingest.slim_array("participants", [
            "team_position", "individual_position", "magic_damage_dealt_to_champions",
            "physical_damage_dealt_to_champions", "true_damage_dealt_to_champions",
            "total_damage_dealt_to_champions", "challenges"]).alias("participants"))

    def count_where(cond) -> F.Column:
        return F.coalesce(F.sum(F.size(F.filter("participants", lambda p: F.coalesce(cond(p), F.lit(False))))), F.lit(0))

    def has_role(p):
        return F.length(trim_ws(p["team_position"])) > 0

    def typed_damage(p):
        return (p["magic_damage_dealt_to_champions"] + p["physical_damage_dealt_to_champions"]
                + p["true_damage_dealt_to_champions"])

    return d.select(
        F.count(F.lit(1)).alias("accepted_matches"),
        F.coalesce(F.sum(F.size("participants")), F.lit(0)).cast("long").alias("participant_rows"),
        count_where(lambda p: ~F.coalesce(has_role(p), F.lit(False))).cast("long")
        .alias("blank_role_rows"),
        count_where(lambda p: has_role(p) & ~p["team_position"].eqNullSafe(
            p["individual_position"])).cast("long").alias("position_disagreements"),
        count_where(lambda p: (p["challenges"]["kill_participation"] < 0)
                    | (p["challenges"]["kill_participation"] > 1)).cast("long")
        .alias("kill_participation_out_of_range"),
        count_where(lambda p: typed_damage(p) != p["total_damage_dealt_to_champions"])
        .cast("long").alias("damage_sum_mismatches"),
        count_where(lambda p: p["challenges"].isNull()).cast("long").alias("missing_challenges"))


def match_cardinality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted matches without ten participants and two teams (narrow, per document)."""
    d = accepted_documents(spark, base_dir)
    # Sizes of one-field arrays: the scan reads a single nested column per array.
    return (d.select("match_id",
                     F.coalesce(F.size("participants.participant_id"), F.lit(0))
                     .alias("participants"),
                     F.coalesce(F.size("teams.team_id"), F.lit(0)).alias("teams"))
            .filter((F.col("participants") != 10) | (F.col("teams") != 2)))


PARTICIPANT_FLAGS = ["first_blood_kill", "first_tower_kill"]


def first_event_holder_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches where a once-per-match flag has no holder or several.

    Holders are counted inside each document with higher-order functions, so
    the check is a narrow scan of the documents table.
    """
    d = accepted_documents(spark, base_dir).select(
        "match_id", ingest.slim_array("participants", PARTICIPANT_FLAGS).alias("participants"),
        ingest.slim_array("teams", ["objectives"]).alias("teams"))

    def holder(flag):
        return lambda p: F.coalesce(p[flag], F.lit(False))

    def first_taken(o):
        return lambda t: F.coalesce(t["objectives"][o]["first"], F.lit(False))

    def has_kills(o):
        return lambda t: F.coalesce(t["objectives"][o]["kills"] > 0, F.lit(False))

    checks = []
    for flag in PARTICIPANT_FLAGS:
        holders = F.size(F.filter("participants", holder(flag)))
        checks.append(F.struct(F.lit(flag).alias("flag"), holders.alias("holders"),
                               F.lit(True).alias("checked")))
    for o in ingest.SNAKE_OBJECTIVES:
        checks.append(F.struct(F.lit(f"{o}_first").alias("flag"),
                               F.size(F.filter("teams", first_taken(o))).alias("holders"),
                               F.exists("teams", has_kills(o)).alias("checked")))
    return (d.select("match_id", F.explode(F.array(*checks)).alias("c"))
            .filter(F.col("c.checked") & (F.col("c.holders") != 1))
            .select("match_id", F.col("c.flag").alias("flag"),
                    F.col("c.holders").cast("int").alias("holders")))


def participant_table_columns() -> list[str]:
    """Columns of the full participant table, challenge fields as challenges_<key>."""
    return (["match_id", *PARTICIPANT_COLUMNS, "perks"]
            + [f"challenges_{c}" for c in CHALLENGE_COLUMNS] + ["game_version", "game_creation"])


def null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and share per column of the participant table, one aggregation pass."""
    p = participants(spark, base_dir)
    cols = participant_table_columns()
    agg = p.select(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot("_rows", cols, "column_name", "nulls")
    return (long.filter(F.col("nulls") > 0)
            .select("column_name", F.col("nulls").cast("long"),
                    (F.col("nulls") / F.col("_rows")).alias("share")))


_PATH_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("key_path", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("occurrences", T.LongType()),
])


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _walk(value, path: str, counts: dict) -> None:
    """Count (path, JSON type) of every value under an object key or in an array."""
    if isinstance(value, dict):
        children = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    elif isinstance(value, list):
        children = [(f"{path}[]", v) for v in value]
    else:
        return
    for p, v in children:
        key = (p, _json_type(v))
        counts[key] = counts.get(key, 0) + 1
        _walk(v, p, counts)


def _key_paths(batches):
    for pdf in batches:
        out = []
        for mid, text in zip(pdf["match_id"], pdf["match_data"]):
            counts: dict = {}
            _walk(json.loads(text), "", counts)
            out += [(mid, p, t, n) for (p, t), n in counts.items()]
        yield pd.DataFrame(out, columns=["match_id", "key_path", "value_type", "occurrences"])


def match_schema_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key paths and JSON value types present in the chosen accepted documents.

    The raw text of each chosen copy is found by a semi-join on the copy's
    (match_id, batch_file, ingested_at); identical twin rows collapse to one
    document; each document is walked once in an Arrow-batched Python task
    (a small recursive helper) and Spark aggregates the counts.
    """
    keys = accepted_documents(spark, base_dir).select("match_id", "batch_file", "ingested_at")
    raw = read_table(spark, base_dir, "match_batches").select(
        "match_id", "batch_file", "ingested_at", "match_data")
    # Identical twin rows share the join key; removing them reuses the join's
    # partitioning on that key, so it adds no exchange.
    chosen = (raw.join(keys, ["match_id", "batch_file", "ingested_at"], "left_semi")
              .dropDuplicates(["match_id", "batch_file", "ingested_at"]))
    per_doc = chosen.select("match_id", "match_data").mapInPandas(_key_paths, _PATH_SCHEMA)
    # One row per document and (path, type): partial aggregation shrinks this to
    # one row per path and type per task before the shuffle.
    return per_doc.groupBy("key_path", "value_type").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("occurrences").alias("occurrences"))


# Reference SQL (DuckDB) used to test the checks above.
MATCH_CARDINALITY_CHECK_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
SELECT match_id, participants, teams FROM (
  SELECT match_id, json_array_length(doc, '$.info.participants')::INTEGER AS participants,
    coalesce(json_array_length(doc, '$.info.teams'), 0)::INTEGER AS teams
  FROM accepted
) WHERE participants <> 10 OR teams <> 2
"""

MATCH_QUALITY_SUMMARY_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + r"""
, p AS (
  SELECT p->>'$.teamPosition' AS tp, p->>'$.individualPosition' AS ip,
    (p->>'$.challenges.killParticipation')::DOUBLE AS kp,
    (p->>'$.magicDamageDealtToChampions')::BIGINT + (p->>'$.physicalDamageDealtToChampions')::BIGINT
      + (p->>'$.trueDamageDealtToChampions')::BIGINT AS typed,
    (p->>'$.totalDamageDealtToChampions')::BIGINT AS total,
    json_type(p, '$.challenges') AS ct
  FROM all_participants
)
SELECT (SELECT count(*) FROM accepted) AS accepted_matches,
  count(*) AS participant_rows,
  count(*) FILTER (WHERE length(regexp_replace(coalesce(tp, ''), '^\s+|\s+$', '', 'g')) = 0)
    AS blank_role_rows,
  count(*) FILTER (WHERE length(regexp_replace(coalesce(tp, ''), '^\s+|\s+$', '', 'g')) > 0
                   AND tp IS DISTINCT FROM ip) AS position_disagreements,
  count(*) FILTER (WHERE kp < 0 OR kp > 1) AS kill_participation_out_of_range,
  count(*) FILTER (WHERE typed <> total) AS damage_sum_mismatches,
  count(*) FILTER (WHERE ct IS NULL OR ct = 'NULL') AS missing_challenges
FROM p
"""

FIRST_EVENT_HOLDER_CHECK_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + """
, p AS (
  SELECT match_id, 'first_blood_kill' AS flag,
    count(*) FILTER (WHERE (p->>'$.firstBloodKill')::BOOLEAN) AS holders, TRUE AS checked
  FROM all_participants GROUP BY match_id
  UNION ALL
  SELECT match_id, 'first_tower_kill',
    count(*) FILTER (WHERE (p->>'$.firstTowerKill')::BOOLEAN), TRUE
  FROM all_participants GROUP BY match_id
), t AS (
  SELECT a.match_id, o.name || '_first' AS flag,
    count(*) FILTER (WHERE (u.t->>('$.objectives.' || o.key || '.first'))::BOOLEAN) AS holders,
    bool_or(coalesce((u.t->>('$.objectives.' || o.key || '.kills'))::INTEGER > 0, FALSE))
      AS checked
  FROM accepted a, unnest(json_extract(a.doc, '$.info.teams[*]')) AS u(t),
    (VALUES ('baron', 'baron'), ('champion', 'champion'), ('dragon', 'dragon'),
            ('horde', 'horde'), ('inhibitor', 'inhibitor'), ('rift_herald', 'riftHerald'),
            ('tower', 'tower')) AS o(name, key)
  GROUP BY a.match_id, o.name
)
SELECT match_id, flag, holders::INTEGER AS holders FROM (SELECT * FROM p UNION ALL SELECT * FROM t)
WHERE checked AND holders <> 1
"""

def _null_count(path: str, name: str) -> str:
    return f"count(*) FILTER (WHERE coalesce(json_type(p, '{path}'), 'NULL') = 'NULL') AS {name}"


_NULL_COUNTS = ",\n    ".join(
    ["count(*) FILTER (WHERE match_id IS NULL) AS match_id"]
    + [_null_count(f"$.{key}", col)
       for (key, _), col in zip(PARTICIPANT_FIELDS, PARTICIPANT_COLUMNS)]
    + [_null_count("$.perks", "perks")]
    + [_null_count(f'$.challenges."{key}"', f"challenges_{col}")
       for (key, _), col in zip(CHALLENGE_FIELDS, CHALLENGE_COLUMNS)]
    + ["count(*) FILTER (WHERE (doc->>'$.info.gameVersion') IS NULL) AS game_version",
       "count(*) FILTER (WHERE (doc->'$.info.gameCreation') IS NULL) AS game_creation"])

NULL_REPORT_SQL = ingest_jobs.ACCEPTED_MATCHES_SQL + r"""
, participant_rows AS (
  SELECT * FROM all_participants
  WHERE length(regexp_replace(coalesce(p->>'$.teamPosition', ''), '^\s+|\s+$', '', 'g')) > 0
), counts AS (
  SELECT count(*) AS n_rows, """ + _NULL_COUNTS + """
  FROM participant_rows
)
SELECT column_name, nulls, nulls / n_rows AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE nulls)
WHERE nulls > 0
"""
