"""Exact duplicates by progressive refinement: length, then opening, then the whole text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import lower_ascii, stored, text_or_empty
from matchlens.sources.tables import read_table

OPENING_CHARS = 256
FILTER_BITS = 1 << 23

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def _crowded_slots(keys: DataFrame, bits: int) -> DataFrame:
    """One bit per slot that holds a (length, opening) group of two rows or more.

    At most bits / 32768 rows of 4 KB, whatever the corpus holds.
    """
    crowded = keys.groupBy("n_chars", "opening").count().where("count > 1")
    slot = F.pmod(F.xxhash64("n_chars", "opening"), F.lit(bits))
    return crowded.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     carry: Sequence[Column] = (), filter_bits: int = FILTER_BITS) -> DataFrame:
    """For every row: id, keep_id, group_size, kept and the columns in `carry`.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest id stays, a null id
    being the smallest; of rows that repeat an id, one stays.

    Rows are grouped by length and by a hash of the opening. Only texts whose
    group has a second row are hashed in full. A fixed-size bitmap tells which
    groups those are, so texts are never shuffled; two groups that fall on the
    same bit cost a needless hash and change no result.
    """
    text = text_or_empty(text_column)
    keyed = docs.select(
        F.col(id_column).alias("id"), text.alias("text"), F.length(text).alias("n_chars"),
        F.xxhash64(lower_ascii(F.substring(text, 1, OPENING_CHARS))).alias("opening"),
        F.struct(F.lit(0).alias("none"), *carry).alias("carried"))
    slot = F.pmod(F.xxhash64("n_chars", "opening"), F.lit(filter_bits))
    crowded = F.broadcast(_crowded_slots(keyed.select("n_chars", "opening"), filter_bits))
    rows = stored(
        keyed.withColumn("page", F.bitmap_bucket_number(slot)).join(crowded, "page", "left").select(
            "id", F.monotonically_increasing_id().alias("row"), "n_chars", "opening",
            F.when(_is_set(F.col("bits"), F.bitmap_bit_position(slot)), F.sha2(lower_ascii(F.col("text")), 256))
            .otherwise("").alias("full"), "carried"), "exact-keys")
    level = ["n_chars", "opening", "full"]
    groups = stored(rows.groupBy(level).agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")),
                    "exact-groups")
    names = [c for c in rows.schema["carried"].dataType.names if c != "none"]
    return rows.join(groups, level).select(
        F.col("id").alias(id_column), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), *(F.col("carried")[c].alias(c) for c in names))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, which copy stays, and the digest of each normalised text."""
    digest = F.sha2(lower_ascii(text_or_empty("text")), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, base_dir, "documents"), carry=[digest])
