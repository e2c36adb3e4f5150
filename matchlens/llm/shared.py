"""Helpers shared by the corpus operators: stored intermediate tables and text columns."""

from __future__ import annotations

import functools
import string
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="matchlens-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which driver and executors share.

    Where it is unset, as in local tests, a fresh temporary folder is used.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or _own_folder()).rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that nothing has used before."""
    return f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write `table` to the shared folder and read it back.

    What follows reads files instead of computing the rows again, also after an
    executor is lost. A sum or minimum per key that is stored before its join
    also lets Spark split a key that has very many rows on the other side. The
    files stay until the folder's owner expires them.
    """
    spark = table.sparkSession
    path = new_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def term_bytes(joined: str) -> bytes:
    """A table for bytes.translate that leaves a UTF-8 text's terms, with one blank for every other byte.

    Terms are runs of the ASCII characters in `joined` and of all characters beyond ASCII. A-Z become a-z.
    """
    kept = {ord(c): ord(c.lower()) for c in joined} | {b: b for b in range(128, 256)}
    return bytes(kept.get(b, ord(" ")) for b in range(256))
