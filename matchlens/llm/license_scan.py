"""License notices found by an exact set-similarity join of text blocks with templates."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import lower_ascii, text_or_empty
from matchlens.sources.tables import read_table

SEPARATORS = r"[\x00-/:-`{-\x7F]+"
BLOCK_WORDS = 32
NOTICE_CONTAINMENT = 0.8
MAX_TEMPLATE_WORDS = 1000


@dataclass(frozen=True)
class Template:
    """A notice to look for. A phrase counts only where its words stand consecutively.

    `deciding` are patterns for what tells this license from similar ones. Each must
    be found among the words, which have one blank before and after them.
    """

    label: str
    text: str
    phrase: bool = False
    deciding: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
)

# The GPL itself, not a license named after it; and its version, not that of another license beside it.
GPL = r"(?<! (lesser|library|affero)( general)?) (general|public) "
GPL_VERSION = r"(?<! (apache|mozilla public)( license)?) (versions?|v|license|gpl)( \d+ (or|and))? %d "

NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "licensed under the apache license version 2 0", deciding=(" apache ", " 2 ")),
    Template("cc-by-nc", "creative commons attribution noncommercial international license",
             deciding=(" non ?commercial ",)),
    Template("cc-by-sa", "creative commons attribution sharealike international license",
             deciding=(" share ?alike ",)),
    Template("gpl-2", "gnu general public license version 2", deciding=(GPL, GPL_VERSION % 2)),
    Template("gpl-3", "gnu general public license version 3", deciding=(GPL, GPL_VERSION % 3)),
    Template("lgpl", "gnu lesser general public license version", deciding=(" lesser ",)),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0",
             deciding=(" mozilla ", " 2 ")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)


def _needed(template: Template, containment: float) -> int:
    size = len(set(template.words))
    return size if template.phrase else ceil(containment * size - 1e-9)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text_or_empty(text)), SEPARATORS), "")


def _by_rarity(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words, from the rarest to the most frequent by documents that have them."""
    counts = dict(words.select(F.explode(F.array_intersect(F.lit(vocabulary), "words")).alias("word"))
                  .groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    templates: tuple[Template, ...] = PHRASES + NOTICES,
                    containment: float = NOTICE_CONTAINMENT) -> DataFrame:
    """Per id: n_words, places (label, word) of phrases, labels of all notices, score.

    A text is cut into blocks of consecutive words that overlap by the longest
    template, so each place lies whole in the one block that owns its first
    word. A block matches a template when it holds at least the share
    `containment` of the template's distinct words; a phrase needs all of them,
    and then a look at their order. A notice also needs its deciding words, so that
    the share left out is never what tells two licenses apart. `score` is the largest share found among
    matches, 0 without one.

    Words are ordered from rare to frequent over the whole corpus. A template is
    listed under so many of its rarest words that a match must have one of them
    (prefix filter); blocks with too few template words drop out (length
    filter), as do pairs whose words after the first common one are too few
    (positional filter). The list of templates is small, and is checked to be.

    A null or empty text has no words and no labels. Rows that share an id are
    reported together, with the word count of the longest.
    """
    vocabulary = sorted({w for t in templates for w in t.words})
    if len(vocabulary) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates hold {len(vocabulary)} different words; at most {MAX_TEMPLATE_WORDS} are allowed")
    words = docs.select(F.col(id_column).alias("id"), _words(F.col(text_column)).alias("words"))
    order = _by_rarity(words, vocabulary)
    rank = {w: k for k, w in enumerate(order)}
    needed = {t: _needed(t, containment) for t in templates}
    longest = max(len(t.words) for t in templates)

    listed = []
    for t in templates:
        own = sorted(set(t.words), key=rank.get)
        listed += [(own[k], t.label, t.phrase, t.words, own, list(t.deciding), needed[t], len(own) - k)
                   for k in range(len(own) - needed[t] + 1)]
    index = docs.sparkSession.createDataFrame(
        listed, "word string, label string, phrase boolean, template array<string>, own array<string>, "
                "deciding array<string>, needed int, rest int")

    n_words = F.size("words")
    starts = F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1, F.lit(BLOCK_WORDS)))
    blocks = words.select("id", n_words.alias("n_words"), F.explode_outer(F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.slice("words", s + 1, F.lit(BLOCK_WORDS + longest - 1)).alias("words")))).alias("block")
    ).select("id", "n_words", "block.start", F.col("block.words").alias("words"))
    known = F.array_intersect(F.lit(order), "words")
    blocks = blocks.withColumn("known", known).withColumn(
        "known", F.when(F.size("known") >= min(needed.values()), F.col("known")))
    pairs = blocks.select("*", F.posexplode_outer("known").alias("position", "word")).join(
        F.broadcast(index), "word", "left")
    overlap = F.size(F.array_intersect("own", "known"))
    possible = F.least(F.size("known") - F.col("position"), "rest") >= F.col("needed")
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    decided = F.forall("deciding", lambda pattern: F.rlike(spaced, pattern))
    found = F.when(possible, F.when(overlap >= F.col("needed"), F.when(decided, overlap / F.size("own"))))

    # Only the first BLOCK_WORDS words of a block start places of its own.
    own_starts = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(BLOCK_WORDS)) - 1)
    places = F.filter(own_starts, lambda s: F.slice("words", s + 1, F.size("template")) == F.col("template"))
    pairs = pairs.withColumn("found", found).select(
        "id", "n_words", "start", "label", "phrase", "found",
        F.when(F.col("found").isNotNull() & F.col("phrase"), places).alias("places"))
    hit = F.col("found").isNotNull() & (~F.col("phrase") | (F.size("places") > 0))
    return pairs.groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(F.size("places") > 0, F.size("places"))), F.lit(0)).alias("n_places"),
        F.min(F.col("start") + F.try_element_at("places", F.lit(1))).cast("long").alias("first_word"),
        F.max(F.col("start") + F.try_element_at("places", F.lit(-1))).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(hit & F.col("phrase"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(hit, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(hit, F.col("found"))), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, with the places of the three phrases that settle a license."""
    return license_notices(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
