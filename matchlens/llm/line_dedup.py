"""Remove passages that occur earlier in the corpus, found by winnowing hashes of words."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import stored, text_or_empty
from matchlens.sources.tables import read_table

RUN_WORDS = 50
BLOCK_CHARS = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15

# Whether a character is white space; none is beyond U+3000.
BLANK = np.array([chr(c).isspace() for c in range(0x3002)])


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of MULTIPLIER from 0, and those of its inverse, modulo 2 ** 64."""
    bases = MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in bases)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = left * np.uint64(MULTIPLIER) + right
    return value ^ (value >> np.uint64(29))


def _folded(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """One value for every `size` consecutive ones, joined from halves that may overlap."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def _word_edges(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of a text, with 0 for white space, and where its words begin and end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = BLANK[np.minimum(codes, len(BLANK) - 1)]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    return np.where(blank, np.uint32(0), codes), edges[::2], edges[1::2]


def _word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the number of words before each text and after the last."""
    codes, begins, _ = _word_edges("\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(begins, ends)])
    if not len(begins):
        return np.zeros(0, np.uint64), bounds
    powers, inverse = _powers(1 << len(codes).bit_length())
    # A word's sum of codes times powers, brought back to the power 0 at its first letter.
    sums = np.add.reduceat(codes * powers[:len(codes)], begins) * inverse[begins]
    return _mixed(sums, sums >> np.uint64(32)), bounds


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows with about BLOCK_CHARS characters of text each time; a longer text comes alone or last."""
    for batch in batches:
        before = batch["text"].str.len().cumsum().shift(fill_value=0)
        for _, block in batch.groupby(before // BLOCK_CHARS):
            yield block


def text_stretches(hashes: np.ndarray, bounds: np.ndarray, run_words: int) -> tuple[np.ndarray, ...]:
    """Stretches of texts as arrays (text, first, last, anchor, content, again).

    `hashes` and `bounds` are those of `_word_hashes`. Every `run_words` consecutive
    words of a text are a run, numbered by its first word. The anchor of a run is
    the smallest hash of a third of its length inside it, so equal runs have equal
    anchors. A stretch is all neighbouring runs, `first` to `last`, with one anchor;
    `content` is the sum of their hashes. `again` tells whether one of them stands
    in another place of the same text too.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(owner[run_words - 1:] == owner[:len(owner) - run_words + 1]) if len(owner) >= run_words else []
    if not len(at):
        return tuple(np.zeros(0, t) for t in (int, int, int, np.int64, np.int64, bool))
    part = max(1, run_words // 3)
    runs = _folded(hashes, run_words, _mixed)[at]
    anchors = _folded(_folded(hashes, part, _mixed), run_words - part + 1, np.minimum)[at]
    owner = owner[at]
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(at)) - 1
    own = _mixed(runs, owner.astype(np.uint64))
    ordered = np.sort(own)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    again = np.isin(own, twice) if len(twice) else np.zeros(len(own), bool)
    text = owner[first]
    return (text, at[first] - bounds[text], at[last] - bounds[text], anchors[first].view(np.int64),
            np.add.reduceat(runs, first).view(np.int64), np.logical_or.reduceat(again, first))


def _stretch_table(docs: DataFrame, run_words: int) -> DataFrame:
    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            text, *columns = text_stretches(*_word_hashes(block["text"].tolist()), run_words)
            yield pd.DataFrame(dict(zip(["id", "first", "last", "anchor", "content", "again"],
                                        [block["id"].to_numpy()[text], *columns])))

    return docs.mapInPandas(stretches, "id long, first int, last int, anchor long, content long, again boolean")


def _run_table(docs: DataFrame, run_words: int) -> DataFrame:
    """Rows (id, first, run) for the runs in the stretches `parts` of each text."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            hashes, bounds = _word_hashes(block["text"].tolist())
            if len(hashes) < run_words:
                continue
            text = np.repeat(np.arange(len(block)), block["first"].str.len())
            first, last = (np.concatenate(block[c].tolist()) for c in ("first", "last"))
            # Texts that share an id also get each other's stretches, which may lie beyond their end.
            last = np.minimum(last, np.diff(bounds)[text] - run_words)
            sizes = np.maximum(last - first + 1, 0)
            text, first = np.repeat(text, sizes), np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            yield pd.DataFrame({"id": block["id"].to_numpy()[text], "first": first,
                                "run": _folded(hashes, run_words, _mixed).view(np.int64)[bounds[text] + first]})

    return docs.select("id", "text", "parts.first", "parts.last").mapInPandas(runs, "id long, first int, run long")


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Rows (id, runs): ranges (first, last) of the runs of words that occur earlier.

    `docs` has id (long, not null) and text. A run is `run_words` consecutive
    words, whatever white space is between them, and has the number of its first
    word, from 0. It occurs earlier if it starts in a document with a smaller id,
    or further up in the same one. Together the runs cover every repeated passage
    to its last word, wherever in a line it begins or ends.

    Only stretches whose anchor stands in another place too are looked at. Of
    stretches with equal content the earliest is kept and the others are repeated
    throughout. Where different ones share an anchor, as at the ends of a passage,
    their runs are compared one by one. For each run only the earliest place is
    kept beside it: a passage in very many documents gives a few rows for each.
    """
    stretches = stored(_stretch_table(docs, run_words), "stretches")
    repeated = stored(stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where(
        "n > 1 OR again").select("anchor"), "repeated-anchors")
    candidates = stored(stretches.join(repeated, "anchor", "left_semi"), "repeated-stretches")
    place = F.struct("id", "first", "last")
    earliest = stored(candidates.groupBy("content").agg(
        F.min("anchor").alias("anchor"), F.min(place).alias("kept"), F.max("again").alias("again"),
        F.count("*").alias("n")), "earliest-stretches")
    whole = candidates.join(earliest.where("n > 1").select("content", "kept"), "content").where(
        place > F.col("kept")).select("id", "first", "last")

    mixed = stored(earliest.groupBy("anchor").agg(
        F.min("content").alias("low"), F.max("content").alias("high"), F.max("again").alias("again")).where(
        "low <> high OR again").select("anchor"), "mixed-anchors")
    parts = earliest.join(mixed, "anchor", "left_semi").select("kept.*").groupBy("id").agg(
        F.collect_list(F.struct("first", "last")).alias("parts"))
    runs = stored(_run_table(docs.join(parts, "id"), run_words), "runs")
    first_runs = stored(runs.groupBy("run").agg(
        F.min(F.struct("id", "first")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "earliest-runs")
    single = runs.join(first_runs, "run").where(F.struct("id", "first") > F.col("kept")).select(
        "id", "first", F.col("first").alias("last"))
    return whole.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def without_runs(text: str, first: np.ndarray, last: np.ndarray, run_words: int) -> str:
    """The text without the words of the runs in these ranges.

    Between the words on both sides stays the white space before the gap, or that
    after it if only that one breaks the line.
    """
    _, begins, ends = _word_edges(text)
    n = len(begins)
    gone = np.cumsum(np.bincount(np.minimum(first, n), minlength=n + 1)
                     - np.bincount(np.minimum(last + run_words, n), minlength=n + 1)) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, at = [], 0
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        before = text[ends[start - 1] if start else 0:begins[start]]
        after = text[ends[end - 1]:begins[end] if end < n else len(text)]
        kept.append(text[at:begins[start] - len(before)])
        kept.append(after if start and (end == n or "\n" in after and "\n" not in before) else before)
        at = ends[end - 1] + len(after)
    return "".join([*kept, text[at:]])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        run_words: int = RUN_WORDS) -> DataFrame:
    """The same rows and columns, without the passages of `run_words` words or more that occur earlier.

    A text that repeats others throughout becomes empty; its row stays. Texts
    without repeats are returned as they are, null ones too. Rows that share an id
    are told apart only by their text: passages found in one go from all of them.
    Rows with a null id are compared with nothing.
    """
    found = repeated_runs(docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text")), run_words)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else without_runs(t, a, b, run_words)
                          for t, a, b in zip(texts, first, last)], dtype=object)

    packed = docs.select(F.col(id_column).cast("long").alias("id"), F.struct(*docs.columns).alias("doc"))
    joined = packed.join(found, "id", "left")
    changed = cut(F.when(F.col("runs").isNotNull(), text_or_empty(F.col("doc")[text_column])), F.col("runs.first"), F.col("runs.last"))
    text = F.when(F.col("runs").isNull(), F.col("doc")[text_column]).otherwise(changed)
    return joined.select(*(text.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns))


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their text after repeated passages are removed."""
    docs = read_table(spark, base_dir, "documents")
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without repeated passages, their length brought up to date."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
