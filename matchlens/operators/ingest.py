"""Raw batch rows to validated, deduplicated match documents, participants and teams.

A raw row carries one match document as JSON text. Rows are classified in a
fixed order of checks (NULL, too short, patch-error text, not a match object,
wrong queue, wrong patch); of the rows that pass, the earliest copy of each
match wins (earliest `ingested_at`, then smallest `batch_file`). Documents are
parsed once with the declared schema and renamed to snake_case by a
positional struct cast, so no per-row Python runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.text import END_MARK, enclosed, trim_ws
from matchlens.sources.match_schema import (
    CHALLENGE_COLUMNS,
    OCCASIONAL_CHALLENGE_COLUMNS,
    MATCH_SCHEMA,
    PARTICIPANT_COLUMNS,
    SNAKE_OBJECTIVES,
    snake_type,
)

PATCH_ERROR_START = "Patch Error: Patch "
PATCH_ERROR_PATTERN = rf"{PATCH_ERROR_START}\d+(\.\d+)?"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MIN_PAYLOAD_LENGTH = 10
# More characters than that from the first to the last that isn't white space. It stops at the first such place,
# where trimming would search the whole text.
LONG_ENOUGH_PATTERN = rf"(?s)\S.{{{MIN_PAYLOAD_LENGTH - 1},}}?\S"
START_LENGTH = 100
RANKED_SOLO_QUEUE = 420
CURRENT_PATCH = "15.6"

# Statuses of a raw row, in the order the checks apply.
STATUS_ORDER = ["null", "short", "patch_error", "malformed", "wrong_queue", "wrong_patch",
                "duplicate", "accepted"]
REJECT_STATUSES = STATUS_ORDER[:6]


def parse_match(text: Column, schema: T.StructType = MATCH_SCHEMA) -> Column:
    """JSON text to the snake_case match struct; NULL or all-NULL for unparsable text.

    `schema` may be a part of the match schema, if no more of a document is needed.

    Only JSON itself is accepted: no single quotes, no numbers such as NaN, and no
    text after the document, see `enclosed`.
    """
    element = T.StructType([*schema.fields, T.StructField(END_MARK, T.BooleanType())])
    parsed = F.from_json(enclosed(text), T.ArrayType(element), JSON_OPTIONS)

    def document(values: Column) -> Column:
        first = F.get(values, F.lit(0))
        return F.when(F.get(values, F.lit(1))[END_MARK], F.struct(*(first[f.name].alias(f.name) for f in schema.fields)))

    # As an argument of `document` the text is parsed once; written out there, it would be parsed for every use.
    return F.get(F.transform(F.array(parsed), document), F.lit(0)).cast(snake_type(schema))


def structural_status(text: Column, doc: Column) -> Column:
    """Status of the checks that do not depend on queue or patch; 'parsed' when all pass.

    A pattern is slow on a whole document, so it sees one only where its start or a plain search leaves the answer open.
    """
    long_enough = F.left(text, F.lit(START_LENGTH)).rlike(LONG_ENOUGH_PATTERN) | text.rlike(LONG_ENOUGH_PATTERN)
    return (F.when(text.isNull(), F.lit("null"))
            .when(~long_enough, F.lit("short"))
            .when(text.contains(PATCH_ERROR_START) & text.rlike(PATCH_ERROR_PATTERN), F.lit("patch_error"))
            .when(doc.isNull() | doc["info"].isNull() | doc["info"]["participants"].isNull(),
                  F.lit("malformed"))
            .otherwise(F.lit("parsed")))


def utc_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp (TIMESTAMP_NTZ).

    Computed by interval arithmetic, so the result does not depend on the
    session time zone, like the other timestamps of the tables.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms, epoch)


def patch_of(version: Column) -> Column:
    """`major.minor` of a game version such as 15.6.680.3482."""
    return F.concat_ws(".", F.slice(F.split(version, r"\."), 1, 2))


def version_matches(version: Column, patch: str) -> Column:
    return F.coalesce(version.startswith(patch + "."), F.lit(False))


def spread_for_parsing(raw: DataFrame) -> DataFrame:
    """Spread raw rows over all cores when the scan yields fewer splits than cores.

    Parsing dominates the cost, and a few large files give a few scan tasks;
    a large input already has many splits and is left as it is (no shuffle).
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def classify_raw(raw: DataFrame, schema: T.StructType = MATCH_SCHEMA) -> DataFrame:
    """Parse every raw row once and attach its structural status.

    Output: the raw columns plus `doc` (parsed struct), `pre_status`,
    `queue_id`, `game_version` and `patch` (NULL unless parsed). A `schema` narrower
    than the match schema needs the queue, the version and the participants.
    """
    doc = parse_match(F.col("match_data"), schema)
    return (raw
            .withColumn("doc", doc)
            .withColumn("pre_status", structural_status(F.col("match_data"), F.col("doc")))
            .withColumn("doc", F.when(F.col("pre_status") == "parsed", F.col("doc")))
            .withColumn("queue_id", F.col("doc.info.queue_id"))
            .withColumn("game_version", F.col("doc.info.game_version"))
            .withColumn("patch", patch_of(F.col("game_version"))))


def copy_rank() -> Column:
    """1 for the first copy of a match: earliest ingested_at, then smallest batch_file."""
    w = Window.partitionBy("match_id").orderBy(F.col("ingested_at").asc_nulls_last(),
                                               F.col("batch_file").asc_nulls_last())
    return F.row_number().over(w)


def passes(queue_ids: Iterable[int], patch: str) -> Column:
    return ((F.col("pre_status") == "parsed")
            & F.coalesce(F.col("queue_id").isin(list(queue_ids)), F.lit(False))
            & version_matches(F.col("game_version"), patch))


def row_status(statuses: DataFrame, queue_ids: Iterable[int] = (RANKED_SOLO_QUEUE,),
               patch: str = CURRENT_PATCH) -> DataFrame:
    """Final status of every raw row from the light status table.

    `statuses` has one row per raw row with batch_file, match_id, ingested_at,
    pre_status, queue_id and game_version. Only the passing rows are ranked, so
    the window shuffles three narrow columns, never the documents.
    """
    queue_ids = list(queue_ids)
    base = statuses.withColumn(
        "status",
        F.when(F.col("pre_status") != "parsed", F.col("pre_status"))
        .when(~F.coalesce(F.col("queue_id").isin(queue_ids), F.lit(False)), F.lit("wrong_queue"))
        .when(~version_matches(F.col("game_version"), patch), F.lit("wrong_patch"))
        .otherwise(F.lit("pass")))
    passing = (base.filter(F.col("status") == "pass")
               .withColumn("status", F.when(copy_rank() == 1, F.lit("accepted"))
                           .otherwise(F.lit("duplicate"))))
    return base.filter(F.col("status") != "pass").unionByName(passing)


def acceptance_key(queue_ids: Iterable[int]) -> str:
    """Name of an acceptance rule: its sorted queue ids joined by commas."""
    return ",".join(str(q) for q in sorted(set(queue_ids)))


def first_copies(classified: DataFrame, queue_sets: Iterable[Iterable[int]],
                 patch: str) -> DataFrame:
    """Rows (row_id, accepted_for) that are the chosen copy of their match under some acceptance rule.

    For every rule (a set of queues and the patch) the chosen copy of a match is
    its earliest passing row (ingested_at, then batch_file). All rules are
    ranked in one pass over the rows partitioned by match_id, and
    `accepted_for` lists the rules a row was chosen for; rows chosen by none
    are dropped. Copies of one match may differ (another queue, patch or a
    truncated text), so ranking happens after the checks, never before. Only narrow
    columns are shuffled, no documents.
    """
    rows = classified.filter(F.col("pre_status") == "parsed").select(
        "row_id", "match_id", "ingested_at", "batch_file", "pre_status", "queue_id", "game_version")
    # One window (one sort) serves every rule: a row is a rule's chosen copy when
    # it passes the rule and no earlier row of its match does.
    earlier = Window.partitionBy("match_id").orderBy(
        F.col("ingested_at").asc_nulls_last(), F.col("batch_file").asc_nulls_last(), "row_id"
    ).rowsBetween(Window.unboundedPreceding, -1)
    flags = []
    for qs in queue_sets:
        ok = passes(qs, patch)
        before = F.coalesce(F.sum(ok.cast("int")).over(earlier), F.lit(0))
        flags.append(F.when(ok & (before == 0), F.lit(acceptance_key(qs))))
    chosen = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return rows.select("row_id", chosen.alias("accepted_for")).filter(F.size("accepted_for") > 0)


def documents_table(first: DataFrame) -> DataFrame:
    """Match-level silver rows: source row columns, info scalars and the nested arrays, as far as they were parsed."""
    parsed = first.schema["doc"].dataType
    info = {name: F.col("doc.info")[name] for name in parsed["info"].dataType.names if name not in ("queue_id", "game_version")}
    info["game_creation"] = utc_from_millis(info["game_creation"])
    return first.select(
        "match_id", "batch_file", "ingested_at", "summoner_id",
        F.col("puuid").alias("source_puuid"),
        "patch", "queue_id", "game_version", "accepted_for",
        *(F.col("doc")[name].alias(name) for name in parsed.names if name != "info"),
        *(value.alias(name) for name, value in info.items()))


def participants_table(documents: DataFrame) -> DataFrame:
    """One row per participant element of every document, blank roles included.

    Participant keys become columns, challenge keys `challenges_<key>`; the
    participant's own team record(s) ride along in `team_rows`, found inside
    the same document, so joining participants to teams needs no shuffle.
    """
    exploded = documents.select(
        "match_id", "patch", "queue_id", "game_version", "game_creation", "ingested_at",
        "batch_file", "accepted_for",
        F.posexplode("participants").alias("participant_pos", "p"), "teams")
    cols = [F.col("p")[c].alias(c) for c in PARTICIPANT_COLUMNS]
    chal = [F.col("p.challenges")[c].alias(f"challenges_{c}") for c in CHALLENGE_COLUMNS + OCCASIONAL_CHALLENGE_COLUMNS]
    team_rows = F.filter("teams", lambda t: t["team_id"] == F.col("p.team_id"))
    role = F.coalesce(F.nullif(trim_ws(F.col("p.team_position")), F.lit("")), F.lit("NONE"))
    return exploded.select(
        "match_id", "participant_pos", *cols, F.col("p.perks").alias("perks"),
        F.col("p.challenges").isNull().alias("challenges_missing"), *chal,
        "game_version", "game_creation", "queue_id", "ingested_at", "batch_file",
        "accepted_for", team_rows.alias("team_rows"), "patch", role.alias("role_key"))


def teams_table(documents: DataFrame) -> DataFrame:
    """One row per team element of every document with flattened objectives."""
    exploded = documents.select("match_id", "patch", "queue_id", "game_version", "accepted_for",
                                F.posexplode("teams").alias("team_pos", "t"))
    obj = []
    for o in SNAKE_OBJECTIVES:
        obj += [F.col("t.objectives")[o]["first"].alias(f"{o}_first"),
                F.col("t.objectives")[o]["kills"].alias(f"{o}_kills")]
    return exploded.select("match_id", "team_pos", F.col("t.team_id").alias("team_id"),
                           F.col("t.win").alias("win"), *obj, F.col("t.bans").alias("bans"),
                           "queue_id", "game_version", "accepted_for", "patch")


def has_role(col: Column) -> Column:
    """A participant has a role when team_position is neither NULL nor blank."""
    return F.coalesce(F.length(trim_ws(col)) > 0, F.lit(False))


def select_matches(df: DataFrame, queue_ids: Iterable[int] = (RANKED_SOLO_QUEUE,),
                   patch: str = CURRENT_PATCH) -> DataFrame:
    """Rows of the silver layer chosen under the rule (queue_ids, patch).

    `patch` is the partition column, so the patch filter prunes partitions.
    """
    return df.filter((F.col("patch") == patch)
                     & F.array_contains("accepted_for", acceptance_key(queue_ids)))


def merged_fact(participants: DataFrame) -> DataFrame:
    """Participants left-joined to their team rows on (match_id, team_id).

    The team rows were gathered inside each document, so this is a narrow
    explode_outer: a participant without a team row keeps NULL team columns.
    """
    obj_cols = []
    for o in SNAKE_OBJECTIVES:
        obj_cols += [F.col("_team.objectives")[o]["first"].alias(f"team_{o}_first"),
                     F.col("_team.objectives")[o]["kills"].alias(f"team_{o}_kills")]
    return (participants
            .withColumn("_team", F.explode_outer("team_rows"))
            .select("*", F.col("_team").isNotNull().alias("has_team_row"), *obj_cols)
            .drop("_team", "team_rows"))


def slim_array(col: str, fields: Iterable[str]) -> Column:
    """An array of structs narrowed to `fields`.

    Extracting each field as an array (`participants.kills`) lets Parquet read
    only those nested columns; higher-order functions over the whole struct
    array would read every field of every element.
    """
    return F.arrays_zip(*[F.col(f"{col}.{f}").alias(f) for f in fields])
