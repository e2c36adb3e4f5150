"""Text labelling as batch operators: prompt items, token budgets and answer parsing.

Answers of a text model arrive as free text. Lines are split and parsed as
VARIANT (`try_parse_json`), so the JSON type of each value is checked
exactly on the JVM: an id must be a string, description a string, tags the
string elements of an array.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.text import END_MARK, enclosed, trim_ws

MAX_TAGS = 7
BATCH_SIZE = 12
TOKEN_BUDGET = 100_000
ANSWER_ALLOWANCE = 1_500
CHARS_PER_TOKEN = 4
ROLE_ORDER = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
KIND_ORDER = ["entity", "cluster"]
SCORE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def parse_lines(responses: DataFrame) -> DataFrame:
    """One row per answer line that is a JSON object with a non-empty string id."""
    lines = responses.select(
        "kind", "role", "response_id", "received_at",
        F.posexplode(F.split("response_text", "\n")).alias("line_no", "line"))
    whole = F.try_parse_json(enclosed(trim_ws(F.col("line"))))
    v = F.when(F.try_variant_get(whole, f"$[1].{END_MARK}", "boolean"), F.try_variant_get(whole, "$[0]", "variant"))
    id_v = F.try_variant_get(v, "$.id", "variant")
    desc_v = F.try_variant_get(v, "$.description", "variant")
    tags_v = F.try_variant_get(v, "$.tags", "array<variant>")
    parsed = lines.select(
        "kind", "role", "response_id", "received_at", "line_no",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_obj"),
        F.when(_is_string(id_v), F.variant_get(id_v, "$", "string")).alias("id"),
        F.when(_is_string(desc_v), F.variant_get(desc_v, "$", "string")).alias("_desc"),
        tags_v.alias("_tags"))
    tags = F.slice(F.transform(F.filter(F.coalesce("_tags", F.array().cast("array<variant>")),
                                        _is_string),
                               lambda t: F.variant_get(t, "$", "string")), 1, MAX_TAGS)
    return (parsed.filter(F.col("_obj") & F.col("id").isNotNull() & (F.length("id") > 0))
            .select("kind", "role", "response_id", "received_at", "line_no", "id",
                    F.coalesce("_desc", F.lit("")).alias("description"), tags.alias("tags")))


def latest_labels(lines: DataFrame) -> DataFrame:
    """One label per (kind, role, id): latest received_at, then larger response_id, later line."""
    w = Window.partitionBy("kind", "role", "id").orderBy(
        F.col("received_at").desc_nulls_last(), F.col("response_id").desc(),
        F.col("line_no").desc())
    best = lines.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    is_entity = F.col("kind") == "entity"
    return best.select(
        "kind", "role", "id",
        F.when(is_entity & F.col("id").contains("__"),
               F.substring_index("id", "__", 1)).alias("champion_key"),
        F.when(F.col("kind") == "cluster",
               F.regexp_extract("id", r"(\d+)", 1).try_cast("int")).alias("cluster"),
        "description", "tags", "response_id")


def parse_scores(responses: DataFrame) -> DataFrame:
    """Numeric score answers (0.0 when not a plain number), ranked within each batch."""
    text = trim_ws(F.col("response_text"))
    score = F.when(text.rlike(SCORE_PATTERN), text.try_cast("double")).otherwise(F.lit(0.0))
    w = Window.partitionBy("batch_no").orderBy(F.col("score").desc(), "response_id")
    return (responses.select("response_id", "batch_no", "candidate",
                             F.coalesce(score, F.lit(0.0)).alias("score"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def _pairs_json(col: str) -> Column:
    """[[name, value], ...] with values rounded to 2 decimals."""
    return F.transform(col, lambda p: F.struct(p["name"].alias("n"),
                                                F.round(p["value"], 2).alias("v")))


def prompt_items(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Entity and cluster prompt items: compact JSON payload and a token estimate."""
    entity = rows.select("team_position", F.lit("entity").alias("kind"),
                         F.concat("champion_name", F.lit("__"), "team_position").alias("item_id"),
                         "strengths", "weaknesses")
    cluster = profiles.select("team_position", F.lit("cluster").alias("kind"),
                              F.col("cluster").cast("string").alias("item_id"),
                              "strengths", "weaknesses")
    items = entity.unionByName(cluster)
    raw = F.to_json(F.struct(F.col("item_id").alias("id"),
                             _pairs_json("strengths").alias("strengths"),
                             _pairs_json("weaknesses").alias("weaknesses")))
    payload = F.regexp_replace(raw, r'\{"n":("(?:[^"\\]|\\.)*"),"v":([^}]*)\}', "[$1,$2]")
    return items.select("team_position", "kind", "item_id", payload.alias("payload"),
                        F.ceil(F.length(payload) / CHARS_PER_TOKEN).cast("int").alias("tokens"))


def budget_batches(items: DataFrame, batch_size: int = BATCH_SIZE,
                   budget: int = TOKEN_BUDGET, allowance: int = ANSWER_ALLOWANCE) -> DataFrame:
    """Batches of `batch_size` items per (role, kind) and the prefix that fits the budget.

    Items are few (champions x roles plus clusters), so the global batch
    numbering and the running sum are windows over a bounded table.
    """
    role_o = F.array_position(F.array(*[F.lit(r) for r in ROLE_ORDER]), F.col("team_position"))
    kind_o = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    rn = F.row_number().over(Window.partitionBy("team_position", "kind").orderBy("item_id"))
    b = (items.withColumn("_ro", F.when(role_o > 0, role_o).otherwise(F.lit(len(ROLE_ORDER) + 1)))
         .withColumn("_ko", kind_o)
         .withColumn("_local", F.ceil(rn / batch_size)))
    order = Window.orderBy("_ro", "team_position", "_ko", "_local")
    b = b.withColumn("batch_no", F.dense_rank().over(order).cast("int"))
    per = b.groupBy("batch_no").agg((F.sum("tokens") + allowance).cast("long").alias("batch_tokens"))
    per = per.withColumn("running_tokens", F.sum("batch_tokens").over(
        Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    first_over = F.min(F.when(F.col("running_tokens") > budget, F.col("batch_no"))).over(
        Window.partitionBy())
    per = per.withColumn("kept", F.coalesce(F.col("batch_no") < first_over, F.lit(True)))
    return (b.join(per, "batch_no")
            .select("team_position", "kind", "item_id", "batch_no", "batch_tokens",
                    "running_tokens", "kept"))


def offline_labeller(batch: list[dict]) -> str:
    """Deterministic stand-in for a text model: one JSON line per item.

    The description names the strongest and weakest features; the tags are
    the strength feature names. Replace with a callable that queries a real
    model to get prose labels.
    """
    import json
    out = []
    for item in batch:
        payload = json.loads(item["payload"])
        strong = [p[0] for p in payload.get("strengths", [])[:3]]
        weak = [p[0] for p in payload.get("weaknesses", [])[:2]]
        desc = f"Stands out in {', '.join(strong)}; trails in {', '.join(weak)}."
        out.append(json.dumps({"id": payload["id"], "description": desc,
                               "tags": [s.replace("_", " ") for s in strong][:MAX_TAGS]}))
    return "\n".join(out)


def label_batches(batches: DataFrame,
                  labeller: Callable[[list[dict]], str] = offline_labeller) -> DataFrame:
    """Ask `labeller` for each kept batch (grouped per batch in a task); raw answers out."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        items = pdf.sort_values("item_id").to_dict("records")
        text = labeller(items)
        first = items[0]
        return pd.DataFrame([{"response_id": int(first["batch_no"]),
                              "batch_no": int(first["batch_no"]), "kind": first["kind"],
                              "role": first["team_position"],
                              "prompt_tokens": int(sum(int(i["tokens"]) for i in items)),
                              "response_text": text}])

    return (batches.filter("kept").groupBy("batch_no").applyInPandas(
        run, "response_id long, batch_no long, kind string, role string, prompt_tokens int, "
             "response_text string")
        .withColumn("received_at", F.current_timestamp()))
