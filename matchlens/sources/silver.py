"""The silver layer: raw batch rows parsed once and stored as Parquet.

Parsing 40 KB JSON documents is the dominant cost of every job, so every input
file is parsed once: its rows are stored with their documents, and a ledger lists
which files that was done for. When files are added, only those are parsed. Then
the first copy of each match is chosen from narrow columns of all rows, and
documents, participants and teams are written as Parquet partitioned by patch (and
role key for participants). Later jobs read these tables with column pruning and
partition pruning, and the written files cut the lineage, so a lost executor never
forces a re-parse.

The tables live under the cluster's shared `spark.checkpoint.dir` (or the folder
named by `matchlens.silver.dir`), in a folder named by a fingerprint of the input
files, the acceptance rules and the layout version.
"""

from __future__ import annotations

import functools
import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from matchlens.operators import ingest
from matchlens.sources.tables import BATCH_TABLE, read_table, table_path

LAYOUT_VERSION = "silver-v9"

# Acceptance rules prepared in every build: ranked solo queue, and the queue
# sets a player profile may draw on (draft, ranked with flex, all three).
DEFAULT_QUEUE_SETS = ((ingest.RANKED_SOLO_QUEUE,), (400,), (420, 440), (400, 420, 440))


@dataclass
class Silver:
    """Handles to the silver tables of one input snapshot."""

    statuses: DataFrame
    documents: DataFrame
    participants: DataFrame
    teams: DataFrame


SILVER_DIR_CONF = "matchlens.silver.dir"
BROADCAST_ROWS = 1_000_000  # of about 60 bytes


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="matchlens-")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder of the stored tables: `matchlens.silver.dir` if set, else one in the shared spark.checkpoint.dir.

    With neither, a local session uses a temporary folder. On a cluster its executors
    would not see one another's files there, so that is an error.
    """
    own = spark.conf.get(SILVER_DIR_CONF, None)
    if own:
        return own.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return f"{root.rstrip('/')}/matchlens"
    if spark.sparkContext.master.startswith("local"):
        return _own_folder()
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")


def _written(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table and read it back; a table without rows keeps its columns."""
    table.write.partitionBy(*partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder below the silver root and read it back.

    Every later use sees the same rows.
    """
    return _written(df, f"{checkpoint_root(df.sparkSession)}/stored/{name}-{uuid.uuid4().hex}")


FILE_STATE = ["file_path", "file_size", "file_modification_time"]


def _files(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Path, size and time of change of a table's files. Reads no content."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(table_path(base_dir, table)))
    return found.select(*(F.col(f"_metadata.{c}").alias(c) for c in FILE_STATE))


def table_state(spark: SparkSession, base_dir: str, table: str) -> str:
    """Digest of the names, sizes and times of change of a table's files."""
    digest = _files(spark, base_dir, table).agg(
        F.sum(F.xxhash64(*FILE_STATE).cast("decimal(38,0)")), F.count("*")).first()
    return f"{digest[0]}-{digest[1]}"


def _fingerprint(spark: SparkSession, base_dir: str, table: str, rules: str) -> str:
    state = table_state(spark, base_dir, table)
    return hashlib.sha1("|".join([LAYOUT_VERSION, base_dir, table, rules, state]).encode()).hexdigest()[:20]


def _complete_build(spark: SparkSession, folder: str) -> str | None:
    """The first complete build below `folder` (one with a completion marker), if any.

    Every build writes into a folder of its own and marks completion last, so
    an interrupted build is never read and nothing is ever overwritten.
    """
    try:
        marks = (spark.read.text(f"{folder}/build-*/complete")
                 .select(F.input_file_name().alias("f")).distinct().collect())
    except AnalysisException:
        return None
    builds = sorted({m.f.rsplit("/complete/", 1)[0] for m in marks})
    return builds[0] if builds else None


def _new_build(folder: str) -> str:
    return f"{folder}/build-{uuid.uuid4().hex}"


def _mark_complete(spark: SparkSession, build: str) -> None:
    spark.range(1).select(F.lit(build).alias("build")).write.mode("errorifexists").text(
        f"{build}/complete")


_SESSION_CACHE: dict[tuple[int, str, str], Silver] = {}


def silver(spark: SparkSession, base_dir: str, queue_ids=(ingest.RANKED_SOLO_QUEUE,),
           patch: str = ingest.CURRENT_PATCH, table: str = BATCH_TABLE) -> Silver:
    """Silver tables for a table of delivered batches in `base_dir`, built on first use.

    One build serves the default acceptance rules for `patch`; a rule outside
    them (another queue set) gets a build of its own.
    """
    sets = DEFAULT_QUEUE_SETS
    if ingest.acceptance_key(queue_ids) not in {ingest.acceptance_key(q) for q in sets}:
        sets = (tuple(queue_ids),)
    rules = patch + "|" + ";".join(ingest.acceptance_key(q) for q in sets)
    # Files that were added or rewritten since the last call lead to a new build.
    state = _fingerprint(spark, base_dir, table, rules)
    key = (id(spark), base_dir, state)
    if key in _SESSION_CACHE:
        return _SESSION_CACHE[key]
    result = _build(spark, base_dir, table, f"{checkpoint_root(spark)}/{state}", sets, patch)
    _SESSION_CACHE[key] = result
    return result


def parsed_rows(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Every raw row of a table with its parsed document and `row_id`; only files that are new get parsed.

    The ledger has an entry for every parsed file, with the part that holds its rows. It
    is written after the part, so the files of an interrupted run are parsed again. A
    file that was rewritten counts as new; rows of files that are gone stay stored but
    are not returned.
    """
    name = hashlib.sha1("|".join([LAYOUT_VERSION, base_dir, table]).encode()).hexdigest()[:20]
    folder = f"{checkpoint_root(spark)}/parsed/{table}-{name}"
    files = _files(spark, base_dir, table)
    try:
        ledger = spark.read.parquet(f"{folder}/ledger")
    except AnalysisException:
        ledger = spark.createDataFrame([], T.StructType([*files.schema.fields, T.StructField("part", T.StringType())]))
    new = files.join(ledger, FILE_STATE, "left_anti").collect()
    raw = read_table(spark, base_dir, table)
    source = raw.select("*", F.col("_metadata.file_path").alias("file_path"))
    if new:
        whole = ledger.isEmpty()
        part = uuid.uuid4().hex
        fresh = source if whole else spark.read.schema(raw.schema).parquet(*(f.file_path for f in new)).select(
            "*", F.col("_metadata.file_path").alias("file_path"))
        (ingest.classify_raw(ingest.spread_for_parsing(fresh)).drop("match_data")
         .withColumn("row_id", F.concat(F.lit(part), F.lit("-"), F.monotonically_increasing_id()))
         .write.parquet(f"{folder}/rows/part={part}"))
        entries = spark.createDataFrame(new, files.schema).withColumn("part", F.lit(part))
        entries.coalesce(1).write.mode("append").parquet(f"{folder}/ledger")
        ledger = ledger.unionByName(entries)
    schema = T.StructType([*ingest.classify_raw(source).drop("match_data").schema.fields,
                           T.StructField("row_id", T.StringType()), T.StructField("part", T.StringType())])
    if not new and ledger.isEmpty():
        return spark.createDataFrame([], schema)
    current = ledger.join(files, FILE_STATE, "left_semi").select("file_path", "part").distinct()
    # The list of files is short. Without the broadcast every document would be shuffled by its file.
    return spark.read.schema(schema).parquet(f"{folder}/rows").join(F.broadcast(current), ["file_path", "part"], "left_semi")


def _build(spark: SparkSession, base_dir: str, table: str, folder: str, sets, patch: str) -> Silver:
    """Read the complete build in `folder`, or make one from the parsed rows."""
    path = _complete_build(spark, folder)
    if path is None:
        path = _new_build(folder)
        rows = parsed_rows(spark, base_dir, table)
        statuses = _written(rows.select("batch_file", "match_id", "ingested_at", "pre_status", "queue_id", "game_version"),
                            f"{path}/statuses")
        chosen = _written(ingest.first_copies(rows, sets, patch), f"{path}/chosen")
        # Row ids are far smaller than documents, which stay where they are unless very many are chosen.
        few = chosen.count() <= BROADCAST_ROWS
        documents = _written(ingest.documents_table(rows.join(F.broadcast(chosen) if few else chosen, "row_id")),
                             f"{path}/documents", "patch")
        tables = {"statuses": statuses, "documents": documents,
                  "participants": _written(ingest.participants_table(documents), f"{path}/participants", "patch", "role_key"),
                  "teams": _written(ingest.teams_table(documents), f"{path}/teams", "patch")}
        spark.createDataFrame([(n, t.schema.json()) for n, t in tables.items()], "name string, columns string").coalesce(
            1).write.json(f"{path}/schemas")
        _mark_complete(spark, path)
    schemas = {r.name: T.StructType.fromJson(json.loads(r["columns"]))
               for r in spark.read.schema("name string, columns string").json(f"{path}/schemas").collect()}
    return Silver(*(spark.read.schema(schemas[n]).parquet(f"{path}/{n}")
                    for n in ("statuses", "documents", "participants", "teams")))


_DERIVED_CACHE: dict[tuple[int, str], DataFrame] = {}


def derived_table(spark: SparkSession, base_dir: str, name: str, version: str,
                  inputs: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
    """A table derived from the inputs, written once per input snapshot and read back.

    Used for results that many jobs consume (a clustering assignment): they are
    computed once, survive executor loss as files, and every consumer sees
    the same rows.
    """
    root = checkpoint_root(spark)
    h = hashlib.sha1(f"{LAYOUT_VERSION}|{name}|{version}|{base_dir}".encode())
    for t in inputs:
        h.update(table_state(spark, base_dir, t).encode())
    key = (id(spark), h.hexdigest())
    if key not in _DERIVED_CACHE:
        folder = f"{root}/derived/{name}-{h.hexdigest()[:20]}"
        path = _complete_build(spark, folder)
        if path is None:
            path = _new_build(folder)
            build().write.mode("errorifexists").parquet(f"{path}/table")
            _mark_complete(spark, path)
        _DERIVED_CACHE[key] = spark.read.parquet(f"{path}/table")
    return _DERIVED_CACHE[key]
