"""Labelling jobs: prompt items, token-budgeted batches, answer parsing and name resolution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import labels, names
from matchlens.plans.aggregation_jobs import champion_role_aggregation
from matchlens.plans.cluster_jobs import cluster_profiles, role_clustering_job
from matchlens.sources.tables import read_table


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "label_responses")


def parse_label_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per (kind, role, id) parsed from the model's entity and cluster answers."""
    r = _responses(spark, base_dir).filter(F.col("kind").isin("entity", "cluster"))
    return labels.latest_labels(labels.parse_lines(r))


def parse_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric score answers, zero when unparsable, ranked within each request batch."""
    return labels.parse_scores(_responses(spark, base_dir).filter(F.col("kind") == "score"))


def attach_labels_to(agg: DataFrame, parsed: DataFrame) -> DataFrame:
    ent = (parsed.filter(F.col("kind") == "entity")
           .select(F.col("champion_key").alias("champion_name"),
                   F.col("role").alias("team_position"), "description", "tags"))
    return (agg.select("champion_name", "team_position")
            .join(ent, ["champion_name", "team_position"], "left")
            .select("champion_name", "team_position",
                    F.coalesce("description", F.lit("")).alias("description"),
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
                    F.col("description").isNotNull().alias("labelled")))


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every champion-role with its parsed entity label ('' and [] when absent)."""
    return attach_labels_to(champion_role_aggregation(spark, base_dir),
                            parse_label_lines(spark, base_dir))


def champion_name_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-text champion names of the answers resolved to catalogue champions."""
    cands = (_responses(spark, base_dir).filter(F.col("candidate").isNotNull())
             .select("candidate").distinct())
    return names.resolve_names(cands, read_table(spark, base_dir, "champion_catalog"))


def champion_alias_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name to compact code name, flagging keys that differ from it."""
    return names.alias_map(read_table(spark, base_dir, "champion_catalog"))


def label_prompt_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity and cluster prompt items with compact JSON payload and token estimate."""
    return labels.prompt_items(role_clustering_job(spark, base_dir),
                               cluster_profiles(spark, base_dir))


def label_batch_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prompt items grouped in batches of twelve, kept while the running budget allows."""
    return labels.budget_batches(label_prompt_items(spark, base_dir))


def label_generation_job(spark: SparkSession, base_dir: str,
                         labeller: Callable[[list[dict]], str] = labels.offline_labeller
                         ) -> DataFrame:
    """Items -> budgeted batches -> labeller answers -> parsed labels (one per id)."""
    items = label_prompt_items(spark, base_dir)
    batches = labels.budget_batches(items).join(
        items.select("team_position", "kind", "item_id", "payload", "tokens"),
        ["team_position", "kind", "item_id"])
    answers = labels.label_batches(batches, labeller)
    return labels.latest_labels(labels.parse_lines(answers))


def write_labels(parsed: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Entity and cluster label tables as Parquet partitioned by role (Spark save `mode`)."""
    parsed.write.mode(mode).partitionBy("kind", "role").parquet(out_dir)


# Reference SQL (DuckDB) used to test the score parsing.
PARSE_SCORES_SQL = r"""
WITH s AS (
  SELECT response_id, batch_no, candidate,
    CASE WHEN regexp_matches(regexp_replace(response_text, '^\s+|\s+$', '', 'g'),
                             '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(regexp_replace(response_text, '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS score
  FROM label_responses WHERE kind = 'score'
)
SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY score DESC, response_id)::INTEGER
  AS rank FROM s
"""

CHAMPION_ALIAS_MAP_SQL = r"""
WITH c AS (
  SELECT champion_id::INTEGER AS champion_id, champion_key, display_name,
    array_to_string(list_transform(
      list_filter(regexp_split_to_array(strip_accents(display_name), '[^A-Za-z0-9]+'),
                  lambda p: p <> ''),
      lambda p: upper(p[1]) || p[2:]), '') AS compact_name
  FROM champion_catalog
)
SELECT champion_id, champion_key, display_name, compact_name,
  compact_name = champion_key AS key_matches
FROM c
"""

PARSE_LABEL_LINES_SQL = r"""
WITH split AS (
  SELECT kind, role, response_id, received_at, string_split(response_text, chr(10)) AS l
  FROM label_responses WHERE kind IN ('entity', 'cluster')
), lines AS (
  SELECT kind, role, response_id, received_at, i AS line_no,
    try(regexp_replace(l[i + 1], '^\s+|\s+$', '', 'g')::JSON) AS j
  FROM split, range(len(l)) AS t(i)
), objs AS (
  SELECT *, j->>'$.id' AS id FROM lines
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.id'), '') = 'VARCHAR' AND length(j->>'$.id') > 0
), labelled AS (
  SELECT kind, role, id, response_id, received_at, line_no,
    CASE WHEN coalesce(json_type(j, '$.description'), '') = 'VARCHAR'
         THEN j->>'$.description' ELSE '' END AS description,
    CASE WHEN coalesce(json_type(j, '$.tags'), '') = 'ARRAY'
         THEN coalesce(list_transform(
                list_filter(json_extract(j, '$.tags[*]'), lambda x: json_type(x) = 'VARCHAR'),
                lambda x: x->>'$'), [])[1:7]
         ELSE [] END AS tags
  FROM objs
), best AS (
  SELECT *, row_number() OVER (PARTITION BY kind, role, id
                               ORDER BY received_at DESC, response_id DESC, line_no DESC) AS r
  FROM labelled
)
SELECT kind, role, id,
  CASE WHEN kind = 'entity' AND contains(id, '__') THEN split_part(id, '__', 1) END
    AS champion_key,
  CASE WHEN kind = 'cluster' THEN TRY_CAST(regexp_extract(id, '(\d+)', 1) AS INTEGER) END
    AS cluster,
  description, tags, response_id
FROM best WHERE r = 1
"""
