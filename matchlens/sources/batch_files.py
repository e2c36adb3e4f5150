"""Raw batch files: CSV with embedded JSON, and the key-renaming rewrite.

Collector batch files are CSV with a header, multi-line quoted fields and
`"` as both quote and escape. The rewrite renames every JSON key of every
document to snake_case (any depth, unknown keys included), so it works on the
JSON text itself rather than on a declared schema: each document is checked and
its keys are replaced in one pass, in a Python UDF that gets a few documents at a time.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.sources.match_schema import snake_case

PATCH_ERROR = re.compile(r"Patch Error: Patch \d+(\.\d+)?")
RAW_COLUMNS = ["summoner_id", "puuid", "match_id", "match_data"]


def read_batch_csv(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read collector CSV batch files (whole folder) with their file name."""
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"'))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.csv(path)
    renamed = df.toDF(*[snake_case(c) for c in df.columns])
    return renamed.withColumn("batch_file", F.col("_metadata.file_name"))


# A JSON string, and the colon after it if it is a key.
STRING = re.compile(r'"((?:[^"\\]|\\.)*)"(\s*:)?')


@functools.lru_cache(maxsize=10_000)
def _key_text(key: str) -> str:
    """A key as it stands in JSON text, in snake_case."""
    plain = json.loads(f'"{key}"') if "\\" in key else key
    return json.dumps(snake_case(plain), ensure_ascii=False)


def _snake_json(text: str | None) -> str | None:
    """Rename keys where they stand in the text, so that values keep their spelling."""
    if text is None or not text.strip() or PATCH_ERROR.search(text):
        return None
    try:
        json.loads(text)
    except ValueError:
        return None
    return STRING.sub(lambda m: _key_text(m[1]) + m[2] if m[2] else m[0], text.strip())


# Arrow would hand over 10,000 documents at a time, hundreds of megabytes; without it a worker gets 100.
@F.udf(T.StringType(), useArrow=False)
def snake_json(text: str | None) -> str | None:
    """JSON text with every object key renamed to snake_case; NULL for unusable text."""
    return _snake_json(text)


def snake_case_rewrite(raw: DataFrame) -> DataFrame:
    """Every raw row with its document's keys in snake_case; other columns copied."""
    return raw.select("batch_file", "match_id", "summoner_id", "puuid",
                      snake_json(F.col("match_data")).alias("match_data"), "ingested_at")


def write_named_files(df: DataFrame, name_column: str, out_dir: str) -> None:
    """One quoted CSV file with a header per value of `name_column`, under exactly that name in the new folder `out_dir`.

    Spark writes the files to a folder beside `out_dir`, with one task for each.
    Only when all are complete do they get their names, and the folder its own in
    one step: a job that fails leaves no `out_dir`. A null or empty name,
    or one with a slash or colon, which Hadoop's file names can't hold, fails the
    job. Without any rows the folder is empty.
    """
    spark = df.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    target = path(out_dir.rstrip("/"))
    files = target.getFileSystem(conf)
    if files.exists(target):
        raise FileExistsError(f"{out_dir} exists already")
    staged = path(f"{target}-{uuid.uuid4().hex}.staged")
    name = F.col(name_column)
    checked = F.when(name.isNull() | name.isin("", ".", "..") | name.rlike("[/:]"),
                     F.raise_error(F.concat(F.lit("not a file name: "), F.coalesce(name, F.lit("NULL"))))).otherwise(name)
    (df.withColumn("_file", checked).drop(name_column).repartition("_file").write.partitionBy("_file")
     .option("header", True).option("quoteAll", True).option("escape", '"').option("maxRecordsPerFile", 0)
     .csv(path(staged, "parts").toString()))
    ready = path(staged, "ready")
    files.mkdirs(ready)
    for folder in files.listStatus(path(staged, "parts")):
        if folder.isDirectory():
            part, = (f.getPath() for f in files.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            _rename(files, part, path(ready, unquote(folder.getPath().getName().removeprefix("_file="))))
    _rename(files, ready, target)
    files.delete(staged, True)


def _rename(files: JavaObject, old: JavaObject, new: JavaObject) -> None:
    if not files.rename(old, new):
        raise OSError(f"could not rename {old} to {new}")
