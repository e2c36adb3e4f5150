"""How much the word use of a language's sources differs, over the terms that enough documents hold."""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.shared import stored, term_bytes
from matchlens.operators.topk import top_k_per_group
from matchlens.sources.tables import read_table

TERM_BYTES = term_bytes(string.ascii_letters)
MIN_DOCUMENTS = 10
PREFIX_BYTES = (4, 12)
FILTER_BITS = 1 << 25
BLOCK_BYTES = 1 << 24  # text whose terms a task counts in one go; that takes about seven times the memory
ROWS_SENT = 1 << 16
PAGE_BITS = 8 * 4096  # what bitmap_construct_agg puts in one row
SHARE = 1_000_000_000  # shares are whole billionths
TERMS_AT_ONCE = 1 << 20  # cells of the table of terms by sources that is compared in one go


def _frequent_slots(prefixes: DataFrame, min_documents: int) -> bytes:
    """One bit for each slot with a prefix that enough documents hold, 4 MB whatever the corpus holds."""
    slot = F.crc32(F.concat("lang", F.lit(b"\0"), "prefix")) % FILTER_BITS + 1
    pages = (prefixes.groupBy("lang", "prefix").agg(F.sum("documents").alias("documents"))
             .where(F.col("documents") >= min_documents)
             .groupBy(F.bitmap_bucket_number(slot).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = bytearray(FILTER_BITS // 8)
    for page in pages:
        start = (page.page - 1) * PAGE_BITS // 8
        bits[start:start + PAGE_BITS // 8] = page.bits
    return bytes(bits)


def _blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The same documents in tables that end once they have `most` bytes of text, whatever the batches hold."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        at = before = 0
        while at < len(ends):
            to = min(len(ends), int(np.searchsorted(ends, before + most - size)) + 1)
            held.append(batch.slice(at, to - at))
            size += int(ends[to - 1]) - before
            at, before = to, int(ends[to - 1])
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in one array, and how many each text has."""
    joined = b" ".join([b"", *texts, b""]).translate(TERM_BYTES)
    edges = np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != ord(" ")))  # before the first and at the last byte
    starts = edges[::2]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(edges[1::2] - starts, out=offsets[1:])
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, b" "))])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return terms, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def count_terms(docs: pa.Table, keys: Sequence[str], size: int | None = None) -> pa.Table:
    """Uses and documents of every term, or of every first `size` bytes of terms, by the columns `keys`.

    All terms are numbered at once. Documents are in the order of their keys, so in
    the sorted pairs of term and document all uses of a term under the same keys are
    neighbours.
    """
    rows = sorted(zip(*(docs[c].to_pylist() for c in (*keys, "text"))), key=lambda row: row[:-1])
    groups = list(dict.fromkeys(row[:-1] for row in rows))
    number = {group: k for k, group in enumerate(groups)}
    group_of = np.array([number[row[:-1]] for row in rows], np.int64)

    terms, n_terms = _split([row[-1] for row in rows])
    coded = (pc.binary_slice(terms, 0, size) if size else terms).dictionary_encode()
    del terms
    pairs = coded.indices.to_numpy().astype(np.int64)
    pairs *= len(rows)
    pairs += np.repeat(np.arange(len(rows), dtype=np.int32), n_terms)
    pairs.sort()
    first_use = np.flatnonzero(np.diff(pairs, prepend=-1))
    term, document = np.divmod(pairs[first_use], len(rows))
    group = group_of[document]
    first_document = np.flatnonzero(np.diff(term * len(groups) + group, prepend=-1))
    group = pa.array(group[first_document])
    return pa.table({
        **{key: pa.array([g[k] for g in groups], pa.binary()).take(group) for k, key in enumerate(keys)},
        "term": coded.dictionary.take(pa.array(term[first_document])).cast(pa.binary()),
        "uses": np.diff(first_use[first_document], append=len(pairs)),
        "documents": np.diff(first_document, append=len(first_use))})


def _may_be_frequent(counts: pa.Table, size: int, passed: Broadcast | None) -> pa.Table:
    """The rows whose term's first `size` bytes are in the bitmap for their language."""
    if passed is None:
        return counts
    langs = counts["lang"].combine_chunks().dictionary_encode()
    seeds = np.array([zlib.crc32(lang + b"\0") for lang in langs.dictionary.to_pylist()], np.int64)[langs.indices.to_numpy()]
    prefixes = pc.binary_slice(counts["term"], 0, size).to_numpy()
    slots = np.fromiter(map(zlib.crc32, prefixes, seeds.tolist()), np.int64, len(prefixes)) % FILTER_BITS
    bits = np.frombuffer(passed.value, np.uint8)
    return counts.filter(pa.array((bits[slots >> 3] >> (slots & 7) & 1).astype(bool)))


def _prefix_counts(docs: DataFrame, size: int, shorter: int, passed: Broadcast | None) -> DataFrame:
    """Documents that hold a term with each prefix of `size` bytes, counted in every task.

    Only prefixes whose first `shorter` bytes passed the level before are sent on.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            counts = _may_be_frequent(count_terms(block, ["lang"], size), shorter, passed)
            yield from counts.select(["lang", "term", "documents"]).rename_columns(
                ["lang", "prefix", "documents"]).to_batches(ROWS_SENT)

    return docs.select("lang", "text").mapInArrow(count, "lang binary, prefix binary, documents long")


def _term_counts(docs: DataFrame, longest: int, passed: Broadcast | None) -> DataFrame:
    """Occurrences and documents of whole terms by language and source, for terms whose longest prefix passed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield from _may_be_frequent(count_terms(block, ["lang", "source"]), longest, passed).to_batches(ROWS_SENT)

    return docs.mapInArrow(count, "lang binary, source binary, term binary, uses long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                   prefix_bytes: Sequence[int] = PREFIX_BYTES) -> DataFrame:
    """Uses of every term that at least `min_documents` documents of its language hold, by source.

    Expects lang, source and text as binary without nulls; returns lang, source,
    term and uses. A term can only be frequent if each of its prefixes is. So the
    texts are read once for each prefix length, and again for whole terms, and
    counts leave a task only where the prefix before was frequent. That is looked up
    in a bitmap of fixed size; two prefixes on one bit cost a needless count and
    change no result.
    """
    spark = docs.sparkSession
    shorter, passed = 0, None
    for size in prefix_bytes:
        bits = _frequent_slots(_prefix_counts(docs, size, shorter, passed), min_documents)
        shorter, passed = size, spark.sparkContext.broadcast(bits)
    counts = stored(_term_counts(docs, shorter, passed), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= min_documents).select("lang", "term"), "frequent-terms")
    return counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "uses")


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's share of all uses in whole billionths, smoothed by two uses for every term."""
    wide = "decimal(28,0)"
    return (F.lit(1) + F.call_function(
        "div", (uses + 2).cast("decimal(20,0)") * F.lit(SHARE).cast("decimal(10,0)"),
        total.cast(wide) + 2 * terms.cast("decimal(20,0)"))).cast("long")


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(terms: DataFrame, unused: dict[bytes, list[int]]) -> DataFrame:
    """Summed differences of all pairs of sources of a language, by task.

    `terms` has lang and `shares`, the (source number, share) of the sources that use
    the term; `unused` lists every source's share of a term that it doesn't use. A
    task holds one number for each pair, as many as the result has rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(shares), len(shares)), np.int64) for lang, shares in unused.items()}
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, shares in zip(batch["lang"].to_pylist(), batch["shares"].to_pylist()):
                by_lang[lang].append(shares)
            for lang, rows in by_lang.items():
                total, base = sums[lang], np.array(unused[lang], np.int64)
                step = max(1, TERMS_AT_ONCE // len(base))
                for at in range(0, len(rows), step):
                    part = rows[at:at + step]
                    table = np.tile(base, (len(part), 1))
                    for row, shares in zip(table, part):
                        row[[s["number"] for s in shares]] = [s["share"] for s in shares]
                    for k in range(len(base)):
                        one, apart = table[:, k:k + 1], table[:, k:k + 1] - table
                        total[k] += (apart * apart // (one + table)).sum(axis=0)
        found = [(lang, a, b, int(total[a, b])) for lang, total in sums.items() if total.any()
                 for a in range(len(total)) for b in range(len(total)) if a != b]
        types = {"lang": pa.binary(), "number": pa.int32(), "other": pa.int32(), "value": pa.int64()}
        yield pa.RecordBatch.from_pydict(
            {name: pa.array([r[k] for r in found], kind) for k, (name, kind) in enumerate(types.items())})

    return terms.mapInArrow(compare, "lang binary, number int, other int, value long")


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      source_column: str = "source", min_documents: int = MIN_DOCUMENTS,
                      prefix_bytes: Sequence[int] = PREFIX_BYTES, top_terms: int = 10) -> DataFrame:
    """Per language and source: how far every other source is, and which terms it overuses most.

    Rows of part `pair` have another source of the language as item and the summed
    difference of all terms' shares as value, the farthest first. Rows of part `term`
    have a term that the source uses more than its language does, with that
    difference, for the first `top_terms`. Terms are runs of letters, in lower case for
    A-Z; those in fewer than `min_documents` documents of the language don't count.

    Null texts, languages and sources count as empty, and repeated rows count each
    time. A source without terms is still compared; in a language without frequent
    terms all distances are 0. Nothing comes from an empty table.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).cast("binary").alias(name)
                         for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    used = stored(frequent_terms(docs, min_documents, prefix_bytes), "term-uses")
    by_term = used.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"))
    langs = by_term.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_uses").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    # One row for every pair of language and source; the result has a row for every two of them.
    groups = stored(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(
        totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
        F.coalesce("total", F.lit(0)).alias("total")), "source-groups")
    unused, numbers = defaultdict(list), []
    for row in groups.orderBy("lang", "source").collect():
        lang = bytes(row.lang)
        numbers.append((lang, row.source, len(unused[lang])))
        unused[lang].append(1 + SHARE * 2 // (row.total + 2 * row.n_terms) if row.n_terms else 0)
    numbered = groups.join(F.broadcast(spark.createDataFrame(numbers, "lang binary, source binary, number int")),
                           ["lang", "source"])

    shares = used.join(F.broadcast(numbered), ["lang", "source"]).withColumn(
        "share", _share(F.col("uses"), F.col("total"), F.col("n_terms")))
    sums = _pair_sums(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("shares")),
                      dict(unused)).groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = numbered.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (numbered.select("lang", "source", "number").join(others, "lang").where("number != other")
             .join(sums, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    lang_share = _share(F.col("lang_uses"), F.col("lang_total"), F.col("n_terms"))
    overused = shares.join(by_term, ["lang", "term"]).withColumn("lang_share", lang_share).where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _difference(F.col("share"), F.col("lang_share")).alias("value"))

    keys, order = ["lang", "source", "part"], [F.desc("value"), F.asc("item")]
    ranked = top_k_per_group(overused, keys, order, top_terms).unionByName(
        pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))))
    return ranked.select(F.col("lang").cast("string").alias(lang_column), F.col("source").cast("string").alias(source_column),
                         "part", F.col("item").cast("string").alias("item"), "value", "rank")


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return source_divergence(read_table(spark, base_dir, "documents"))
