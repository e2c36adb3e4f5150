"""Mix sources, languages and topics to target shares by iterative proportional fitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.shared import lower_ascii, stored, text_or_empty
from matchlens.sources.tables import read_table

TOPIC_TERMS = {
    "legal": r"\b(?:licen[sc]e[ds]?|copyright|terms|warranty|liability|court|law)\b",
    "technical": r"\b(?:token|password|api|key|server|code|software|data|http|https)\b",
    "contact": r"\b(?:email|phone|address|contact|call)\b|@",
}
FLATTENING = {"source": 0.8, "lang": 0.8, "topic": 1.0}
SAMPLED_SHARE = 0.75
TOLERANCE = 0.001
MAX_PASSES = 50


def topic_of(text_column: str, terms: dict[str, str] | None = None):
    """The topic whose terms occur most often in the whole text; `general` where none does."""
    text = lower_ascii(text_or_empty(text_column))
    counts = [F.struct(F.regexp_count(text, F.lit(pattern)).alias("n"), F.lit(topic).alias("topic"))
              for topic, pattern in (terms or TOPIC_TERMS).items()]
    best = F.greatest(*counts)
    return F.when(best["n"] > 0, best["topic"]).otherwise("general")


def target_shares(cells: DataFrame, flattening: dict[str, float]) -> dict[str, DataFrame]:
    """Per dimension, target shares proportional to the tokens to a power of at most 1.

    A power below 1 gives small sources more and dominant ones less.
    """
    shares = {}
    for name, power in flattening.items():
        sums = stored(cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part")), "share-parts")
        whole = F.lit(sums.agg(F.sum("part")).first()[0]).cast("double")
        shares[name] = sums.select(name, (F.col("part") / whole).alias("share"))
    return shares


def given_shares(cells: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Target shares (value, share) in proportion to a caller's weights."""
    whole = sum(weights.values())
    return cells.sparkSession.createDataFrame([(value, w / whole) for value, w in weights.items()], "value string, share double")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         max_passes: int = MAX_PASSES, sampled_share: float = 0.0) -> DataFrame:
    """Add `weight`: the cells' tokens scaled until every marginal has its target share.

    `cells` has the dimensions and `tokens`; each target has a dimension and
    `share`, which add up to 1. A pass scales one dimension after the other;
    its windows hold cells, one row for each combination of values. No cell gets
    more than a sample of `sampled_share` of all tokens can take from it, so that
    others make up for it in the next pass. Passes end when no marginal is off by
    more than `tolerance` of the whole, when a pass no longer brings them nearer
    (targets that the cells can't reach), or after `max_passes`. Values without a
    target, or with a share of 0, get weight 0.
    """
    before = float("inf")
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    weighted = cells.withColumn("weight", F.col("tokens") / F.lit(total))
    for name, target in targets.items():
        weighted = weighted.join(target.withColumnRenamed("share", f"{name}_share"), name, "left")
    weighted = stored(weighted.fillna(0.0, [f"{name}_share" for name in targets]), "raked-cells")
    most = F.col("tokens") / F.lit(total * sampled_share) if sampled_share else F.lit(float("inf"))
    for _ in range(max_passes):
        for name in targets:
            now, share = F.col(f"{name}_now"), F.col(f"{name}_share")
            weighted = weighted.withColumn(f"{name}_now", F.sum("weight").over(Window.partitionBy(name))).withColumn(
                "weight", F.least(F.coalesce(F.try_divide(F.col("weight") * share, now), F.lit(0.0)), most))
        weighted = stored(weighted, "raked-cells")
        off = F.greatest(*(F.max(F.abs(F.col(f"{name}_now") - F.col(f"{name}_share"))) for name in targets), F.lit(0.0))
        gap = weighted.agg(off).first()[0] or 0.0
        if gap <= tolerance or abs(before - gap) <= tolerance / 100:
            break
        before = gap
    return weighted.select(*cells.columns, (F.col("weight") * total).alias("weight"))


def _scale(raked: DataFrame, sampled_share: float) -> float:
    """The factor that turns weight per token into a probability, for the wanted share of all tokens.

    Cells that reach probability 1 give all they have; the others make up for the rest.
    """
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        total, taken, open_weight = raked.agg(
            F.sum("tokens"), F.sum(F.when(whole, F.col("tokens")).otherwise(0)),
            F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return scale
        larger = (sampled_share * total - taken) / open_weight
        if larger <= scale * (1 + 1e-6):
            return scale
        scale = larger


def sampling_plan(docs: DataFrame, flattening: dict[str, float] | None = None, sampled_share: float = SAMPLED_SHARE,
                  seed: int = 7, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Per row: tokens, weight, probability and sampled, next to the row's id and dimensions.

    `docs` has doc_id, text and the dimensions that `flattening` or `targets` name.
    `targets` gives a dimension's values their weights in the sample; values that it
    leaves out are not sampled. Other dimensions follow `flattening`. `weight` is
    the cell's raked weight per token. The probability is in proportion to it, up
    to 1, and such that the sample is expected to hold `sampled_share` of all
    tokens. A row is sampled when the hash of its id falls below its probability,
    so a rerun picks the same rows, and rows that repeat an id go together. A null
    source, language or topic is a value of its own (an empty string); texts
    without tokens fall outside the shares and are sampled with probability 1.
    """
    targets = targets or {}
    flattening = {n: power for n, power in (flattening or ({} if targets else FLATTENING)).items() if n not in targets}
    names = [*targets, *flattening]
    tokens = F.size(F.array_remove(F.split(text_or_empty("text"), r"\s+"), "")).cast("long")
    rows = stored(docs.select("doc_id", *(F.coalesce(n, F.lit("")).alias(n) for n in names), tokens.alias("tokens")),
                  "token-counts")
    cells = stored(rows.where("tokens > 0").groupBy(names).agg(F.sum("tokens").alias("tokens")), "token-cells")
    shares = {n: given_shares(cells, weights).withColumnRenamed("value", n) for n, weights in targets.items()}
    raked = rake(cells, shares | target_shares(cells, flattening), sampled_share=sampled_share)
    per_token = F.col("weight") / F.col("tokens")
    chances = raked.select(*names, per_token.alias("weight"),
                           F.least(per_token * _scale(raked, sampled_share), F.lit(1.0)).alias("probability"))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11)).cast("double") / float(1 << 53)
    same = reduce(lambda x, y: x & y, (F.col(f"r.{n}") == F.col(f"c.{n}") for n in names))
    return rows.alias("r").join(chances.alias("c"), same, "left").select(
        "r.*", F.coalesce("c.weight", F.lit(1.0)).alias("weight"),
        F.coalesce("c.probability", F.lit(1.0)).alias("probability")).withColumn("sampled", draw < F.col("probability"))


def expected_shares(plan: DataFrame, dimension: str) -> DataFrame:
    """Per value of a dimension: the share of the sample's tokens that a sampling plan is expected to take from it.

    Where a source has too few tokens for its target, this share is smaller.
    """
    taken = F.sum(F.col("tokens") * F.col("probability"))
    sums = plan.groupBy(dimension).agg(taken.alias("expected"))
    whole = F.lit(sums.agg(F.sum("expected")).first()[0]).cast("double")
    return sums.select(dimension, F.try_divide("expected", whole).alias("share"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its calibrated weight and probability, and whether the mixture takes it."""
    docs = read_table(spark, base_dir, "documents")
    return sampling_plan(docs.select("doc_id", "text", "source", "lang", topic_of("text").alias("topic")))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mixture takes."""
    plan = sampling_plan(docs.select("doc_id", "text", "source", "lang", topic_of("text").alias("topic")))
    return docs.join(plan.where("NOT sampled").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
