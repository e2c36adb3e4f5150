"""Ranked lexical search: one scan of the texts for the terms of all items at once."""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import stored, term_bytes
from matchlens.operators.topk import top_k_per_group
from matchlens.sources.tables import read_table

TERM_BYTES = term_bytes(string.ascii_letters + string.digits)
BLOCK_TERMS = 500_000  # terms of all items of a block, which bounds what is broadcast
LENGTH_SHARE = 90  # how far a document's length counts, in percent
TOTALS = -1  # stands for a term where documents and terms are counted


@dataclass
class Items:
    """The terms of a block of items, and which items hold each."""

    keys: list  # item ids
    terms: list[str]
    holders: list[np.ndarray]  # per term the places of its items in `keys`

    @classmethod
    def of(cls, texts: dict[object, set[str]]) -> Items:
        holders = defaultdict(list)
        for at, terms in enumerate(texts.values()):
            for term in terms:
                holders[term].append(at)
        return cls(list(texts), list(holders), [np.array(x) for x in holders.values()])

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the terms' numbers. Each has a blank on both sides, so only whole terms match."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        if self.terms:
            found.make_automaton()
        return found


def _terms(text: bytes | None) -> bytes:
    return (text or b"").translate(TERM_BYTES)


def _counts(automaton: ahocorasick.Automaton, terms: bytes) -> Counter:
    """How often each of the automaton's terms stands in a text; neighbours share the blank between them."""
    return Counter(map(itemgetter(1), automaton.iter(f" {terms.decode()} "))) if len(automaton) else Counter()


def _document_frequencies(docs: DataFrame, automaton: Broadcast) -> dict[int, tuple[int, int]]:
    """Documents and occurrences by term number; under TOTALS documents with terms, and all terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = Counter()
        n_terms = 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                terms = _terms(text)
                if n := len(terms.split()):
                    n_terms += n
                    documents.update([TOTALS, *_counts(automaton.value, terms)])
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(documents.keys(), pa.int64()), "documents": pa.array(documents.values(), pa.int64()),
            "n_terms": pa.array([n_terms if t == TOTALS else 0 for t in documents], pa.int64())})

    rows = docs.select("text").mapInArrow(count, "term long, documents long, n_terms long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("n_terms").alias("n_terms")).collect()
    return {r.term: (r.documents, r.n_terms) for r in rows}


class Best:
    """The best documents of every item so far; equal scores by ascending id, a null id last."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.held = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # scores below are of no use

    def offer(self, doc_id: int | None, scores: np.ndarray) -> None:
        for at in np.flatnonzero(scores >= self.least).tolist():
            entry = (int(scores[at]), -(1 << 64) if doc_id is None else -doc_id)
            held = self.held[at]
            if len(held) < self.top:
                heapq.heappush(held, entry)
            else:
                heapq.heappushpop(held, entry)
            if len(held) == self.top:
                self.least[at] = held[0][0]


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """The best documents of each task, for a block of items: at most `top` rows for each item and task."""
    spark = docs.sparkSession
    automaton = spark.sparkContext.broadcast(items.automaton())
    found = _document_frequencies(docs, automaton)
    n_docs, n_terms = found.get(TOTALS, (0, 0))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(k, (0,))[0] + 1)))
                        for k in range(len(items.terms))], np.int64)
    shared = spark.sparkContext.broadcast((weights, items.holders))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, holders = shared.value
        best = Best(len(items.keys), top)
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                terms = _terms(text)
                counts = _counts(automaton.value, terms)
                if not counts:
                    continue
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * len(terms.split()) * n_docs // n_terms
                numbers = np.fromiter(counts, np.int64, len(counts))
                tf = np.fromiter(counts.values(), np.int64, len(counts))
                gains = weights[numbers] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                scores = np.zeros(len(items.keys), np.int64)
                of_term = [holders[n] for n in numbers.tolist()]
                np.add.at(scores, np.concatenate(of_term), np.repeat(gains, [len(x) for x in of_term]))
                best.offer(doc_id, scores)
        rows = [(at, None if minus < -(1 << 63) else -minus, value)
                for at, held in enumerate(best.held) for value, minus in held]
        yield pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], pa.int64())
                                          for k, name in enumerate(["item", "doc_id", "score"])})

    return docs.mapInArrow(score, "item long, doc_id long, score long")


def _item_blocks(items: DataFrame, block_terms: int) -> tuple[DataFrame, int]:
    """Distinct (item_id, term, block) rows, with at most about `block_terms` rows in each block.

    An item is never divided, so a single item with more terms is a block of its own.
    """
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    lower = F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)
    terms = stored(items.select("item_id", F.explode(F.split(lower, " ")).alias("term"))
                   .where("term != ''").distinct(), "item-terms")
    sizes = terms.groupBy("item_id").count()
    n_items, blocks = sizes.count(), 1
    while True:
        block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
        largest = sizes.groupBy(block).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0
        if largest <= block_terms or blocks >= 4 * n_items:
            return terms.withColumn("block", block), blocks
        blocks *= 2


def ranked_search(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", top: int = 10,
                  block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The `top` documents of every item by the summed weight of its terms in them.

    Returns the item's id, `rank` from 1, `doc_id` and `score`. Terms are runs of
    letters, digits and characters beyond ASCII, in lower case for A-Z. A rare term
    weighs more, repeats count less and less, and so do terms in long documents.

    An automaton of all items' terms reads the texts twice: to count the documents
    that hold each term, then to score. Nothing is stored per document; a task keeps
    the best documents of each item only. Items are taken in blocks, whose size
    bounds the automaton, and each block reads the texts again.

    Null texts have no terms. Only scores above 0 count, so an item without terms has
    no rows. Rows with the same item id, also null, are one item with the terms of
    all. Equal scores go by ascending document id, a null id last; of rows that
    repeat a document each has its own rank.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    terms, blocks = _item_blocks(items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")),
                                 block_terms)
    spark = docs.sparkSession
    key_type = terms.schema["item_id"].dataType.simpleString()
    found = None
    for number in range(blocks):
        texts = defaultdict(set)
        for row in terms.where(F.col("block") == number).select("item_id", "term").toLocalIterator():
            texts[row.item_id].add(row.term)
        if not texts and (found is not None or number < blocks - 1):
            continue
        block = Items.of(texts)
        keys = spark.createDataFrame(list(enumerate(block.keys)), f"item long, item_id {key_type}")
        part = stored(_search_block(docs, block, top), "search-hits").join(F.broadcast(keys), "item").select(
            F.lit(number).alias("block"), "item", "item_id", "doc_id", "score")
        found = part if found is None else found.union(part)
    hits = found.withColumn("row", F.monotonically_increasing_id())
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    return top_k_per_group(hits, ["block", "item"], order, top).select(
        F.col("item_id").alias(item_column), "rank", F.col("doc_id").alias(id_column), "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to find leaked test questions."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
