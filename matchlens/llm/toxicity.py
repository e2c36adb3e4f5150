"""Tag toxic spans with a linear-chain conditional random field, and score documents by them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import text_or_empty
from matchlens.sources.tables import read_table

TOXIC_SCORE = 0.7
TRAINING_DOCUMENTS = 6000
WINDOW_WORDS = 21
CLEAN_WINDOWS = 4
EPOCHS = 150
MARK_RATIO = 10
DENSE_WORDS = 50
STEM_CHARS = (4, 5, 6)
CACHED_WORDS = 500_000
PADDED_CELLS = 1 << 20

WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, so that other forms of a word share what is learnt about it."""
    return [word, *(f"{word[:n]}-" for n in STEM_CHARS)]


class WordOdds(dict):
    """Log-odds of words, summed from their features when first asked for."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = odds = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
        return odds

    def __reduce__(self):
        return WordOdds, (self.weights, self.bias)


@dataclass
class ToxicityModel:
    """Log-odds of a word to be toxic, links between neighbouring words, and the scale of document scores."""

    odds: WordOdds = field(default_factory=lambda: WordOdds({}, -8.0))
    links: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # [label of a word, label of the next]
    scale: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0, 0.0]))

    def emissions(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.odds.__getitem__, words), np.float64, len(words))

    def document_score(self, chances: list[np.ndarray]) -> np.ndarray:
        """Probability of a toxic document from the probabilities of its words."""
        return 1 / (1 + np.exp(-document_evidence(chances) @ self.scale))


def document_evidence(chances: list[np.ndarray]) -> np.ndarray:
    """Per document a constant, its largest word probability, and how dense toxic words are (1 from one in 50)."""
    return np.array([[1.0, p.max(initial=0.0), min(1.0, DENSE_WORDS * p.sum() / max(1, len(p)))] for p in chances]
                    ).reshape(-1, 3)


def text_words(text: str) -> list[str]:
    return [intern(w.lower()) for w in WORD.findall(text)]


def _step(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Log-odds that a word's neighbour passes on: of its being toxic against clean."""
    ratio, link = np.exp(np.clip(odds, -600, 600)), np.exp(links)
    return np.log((ratio * link[1, 1] + link[0, 1]) / (ratio * link[1, 0] + link[0, 0]))


def chain_log_odds(emissions: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages for chains in rows, longest first; their sum is each word's log-odds."""
    forward = np.array(emissions, order="F")  # the words at one place in all chains lie together
    backward = np.zeros_like(forward)
    active = [int(np.searchsorted(-lengths, -t)) for t in range(emissions.shape[1] + 1)]  # chains longer than t
    for t in range(1, emissions.shape[1]):
        n = active[t]
        forward[:n, t] += _step(forward[:n, t - 1], links)
    for t in range(emissions.shape[1] - 2, -1, -1):
        n = active[t + 1]
        backward[:n, t] = _step(backward[:n, t + 1] + emissions[:n, t + 1], links.T)
    return forward, backward


def word_probabilities(emissions: list[np.ndarray], links: np.ndarray) -> list[np.ndarray]:
    """Probability of each word to be toxic, for texts of any lengths.

    Texts are taken in order of length, as many at once as fit PADDED_CELLS.
    """
    found: list[np.ndarray] = [np.zeros(0)] * len(emissions)
    order = sorted((k for k, e in enumerate(emissions) if len(e)), key=lambda k: -len(emissions[k]))
    while order:
        width = len(emissions[order[0]])
        some, order = order[:max(1, PADDED_CELLS // width)], order[max(1, PADDED_CELLS // width):]
        lengths = np.array([len(emissions[k]) for k in some])
        padded = np.zeros((len(some), width))
        for row, k in enumerate(some):
            padded[row, :lengths[row]] = emissions[k]
        forward, backward = chain_log_odds(padded, lengths, links)
        chance = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        for row, k in enumerate(some):
            found[k] = chance[row, :lengths[row]]
    return found


def toxic_marks(texts: Sequence[list[str]], toxic: Sequence[int]) -> set[str]:
    """Features of words that mark toxic texts: labels of documents carried over to words.

    A text counts for a feature only if the word stands between neighbours that no
    earlier text had, so copies of one text count once. A feature is kept when its
    texts are toxic so much more often than others that chance doesn't explain it
    for any of all the features tried (a likelihood ratio test).
    """
    seen: set[int] = set()
    counts: tuple[Counter, Counter] = Counter(), Counter()
    sizes = [0, 0]
    for words, label in zip(texts, toxic):
        places = {hash(p): p[1] for p in zip(["", *words], words, [*words[1:], ""])}
        new = {w for place, w in places.items() if place not in seen}
        seen.update(places)
        counts[label].update({f for w in new for f in word_features(w)})
        sizes[label] += len(new)
    share = sizes[1] / max(1, sum(sizes))
    needed = 2 * np.log(max(2, len(counts[1]))) + 4
    found = set()
    for feature, bad in counts[1].items():
        good = counts[0][feature]
        if bad < MARK_RATIO * good:
            continue
        ratio = bad * np.log(bad / (share * (bad + good)))
        if good:
            ratio += good * np.log(good / ((1 - share) * (bad + good)))
        if 2 * ratio > needed:
            found.add(feature)
    return found


def _windows(texts: Sequence[list[str]], toxic: Sequence[int],
             marks: set[str]) -> list[tuple[list[str], list[float]]]:
    """Words and their labels, longest first: around each marked word, and spread over the clean texts.

    Near the end of a text a window is moved back into it; a text shorter than a window is taken whole.
    """
    rows = []
    marked_words = {w for w in set().union(*texts) if not marks.isdisjoint(word_features(w))}
    for words, label in zip(texts, toxic):
        marked = [w in marked_words for w in words]
        at = {k for k, m in enumerate(marked) if m}
        if not label:
            at.update(range(0, len(words), max(1, len(words) // CLEAN_WINDOWS)))
        for start in sorted({max(0, min(k - WINDOW_WORDS // 2, len(words) - WINDOW_WORDS)) for k in at}):
            part = slice(start, start + WINDOW_WORDS)
            rows.append((words[part], [float(label and m) for m in marked[part]]))
    return sorted(rows, key=lambda row: -len(row[0]))


def fit_chain(windows: list[tuple[list[str], list[float]]], epochs: int = EPOCHS) -> ToxicityModel:
    """Fit feature weights and links to windows of labelled words, longest first, by gradient steps on the likelihood."""
    counts = Counter(f for words, _ in windows for w in set(words) for f in word_features(w))
    names = {f: k + 1 for k, f in enumerate(f for f, n in counts.items() if n > 1)}
    vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for words, _ in windows for w in words))}
    features = np.array([[names.get(f, 0) for f in word_features(w)] for w in vocabulary])
    lengths = np.array([len(words) for words, _ in windows])
    inside = np.arange(lengths[0]) < lengths[:, None]
    ids, labels = np.zeros(inside.shape, int), np.zeros(inside.shape)
    ids[inside] = [vocabulary[w] for words, _ in windows for w in words]
    labels[inside] = [y for _, marked in windows for y in marked]
    ids, labels, inside = (np.asfortranarray(x) for x in (ids, labels, inside))
    pairs = inside[:, 1:]
    a, b = labels[:, :-1][pairs], labels[:, 1:][pairs]
    true = np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
    bias, weights, links = 0.0, np.zeros(len(names) + 1), np.zeros((2, 2))
    squares = [1e-6, np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(epochs):
        odds = bias + weights[features].sum(1)
        forward, backward = chain_log_odds(odds[ids.T].T, lengths, links)
        chance = inside / (1 + np.exp(-(forward + backward)))
        gap = labels - chance
        # A word is toxic together with the next: the next one's chance times this one's, given the next.
        both = chance[:, 1:] / (1 + np.exp(-(forward[:, :-1] + links[1, 1] - links[0, 1])))
        right, left, toxic = chance[:, 1:].sum(), (chance[:, :-1] * pairs).sum(), both.sum()
        expected = np.array([[len(a) - left - right + toxic, right - toxic], [left - toxic, toxic]])
        by_word = np.bincount(ids.T.ravel(), gap.T.ravel(), len(vocabulary))
        by_feature = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), len(weights))
        steps = [gap.sum(), by_feature - 0.01 * weights, true - expected - 0.01 * links]
        steps[1][0] = 0.0  # features seen once say nothing
        squares = [s + g * g for s, g in zip(squares, steps)]
        bias, weights, links = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((bias, weights, links), steps, squares))
    return ToxicityModel(WordOdds({f: float(weights[k]) for f, k in names.items()}, float(bias)), links)


def fit_toxicity(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Learn from labelled documents. Without any toxic words, every document gets the base rate."""
    words = [text_words(t) for t in texts]
    rate = (sum(toxic) + 0.5) / (len(toxic) + 10)
    marks = toxic_marks(words, toxic)
    windows = _windows(words, toxic, marks)
    if not any(any(marked) for _, marked in windows):
        return ToxicityModel(scale=np.array([np.log(rate / (1 - rate)), 0.0, 0.0]))
    model = fit_chain(windows)
    inputs = document_evidence(word_probabilities([model.emissions(w) for w in words], model.links))
    target, scale = np.asarray(toxic, dtype=float), np.zeros(inputs.shape[1])
    for _ in range(25):  # Newton steps, held back a little so that separable labels stay finite
        chance = 1 / (1 + np.exp(-inputs @ scale))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(scale))
        scale += np.linalg.solve(curve, inputs.T @ (target - chance) - 0.1 * scale)
    model.scale = scale
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept for tests, and so never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on up to `documents` labelled texts outside the held-out part, picked by the hash of their id.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1). Rows without a label are passed over.
    The texts meet in one task, which returns the model; the driver never holds them.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(documents)
    rows = docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = sorted((key, toxic, text) for batch in batches
                       for key, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"]))
        model = fit_toxicity([t for _, _, t in texts], [y for _, y, _ in texts])
        yield pd.DataFrame({"weights": [list(model.odds.weights.items())], "bias": [model.odds.bias],
                            "links": [model.links.ravel().tolist()], "scale": [model.scale.tolist()]})

    fitted = rows.repartition(1).mapInPandas(
        fit, "weights array<struct<feature:string,weight:double>>, bias double, links array<double>, scale array<double>"
    ).first()
    if fitted is None:
        return ToxicityModel()
    return ToxicityModel(WordOdds({w.feature: w.weight for w in fitted.weights}, fitted.bias),
                         np.array(fitted.links).reshape(2, 2), np.array(fitted.scale))


def toxicity(text_column: str, model: ToxicityModel) -> Column:
    """Struct (score, spans) of the whole text.

    Each span has begin and end, in characters from 0, of a word that is toxic with
    a probability of at least 0.5, and that probability. A null or empty text has
    no spans and the lowest score.
    """
    shared = model

    @F.pandas_udf("score double, spans array<struct<begin:int,end:int,probability:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chances = word_probabilities([shared.emissions(text_words(t)) for t in texts], shared.links)
            spans = []
            for text, chance in zip(texts, chances):
                toxic = set(np.flatnonzero(chance >= 0.5).tolist())
                spans.append([{"begin": m.start(), "end": m.end(), "probability": float(chance[k])}
                              for k, m in enumerate(WORD.finditer(text)) if k in toxic] if toxic else [])
            yield pd.DataFrame({"score": shared.document_score(chances), "spans": spans})

    return judge(text_or_empty(text_column))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document, with the offending words' places."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, base_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "found.spans")


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that score below TOXIC_SCORE."""
    model = train_toxicity(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select(F.struct(*docs.columns).alias("doc"), toxicity("text", model).alias("found"))
    return scored.where(F.col("found.score") < TOXIC_SCORE).select("doc.*")
