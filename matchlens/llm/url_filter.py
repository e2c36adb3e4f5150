"""URL filtering: rules first, then logistic regression on character n-grams of host and path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import lower_ascii, stored, text_or_empty
from matchlens.sources.tables import read_table

NGRAM_CHARS = 4
HASH_BUCKETS = 1 << 14
TRAINING_URLS = 5000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with the rule's."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (pattern, verdict) of the longest rule that fits, else null."""
    cases = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))]
    return F.coalesce(*cases)


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression over hashed n-grams; `labelled` has host, path and blocked (0 or 1).

    Host and path are spelled out as characters between end marks, so an n-gram
    at an end differs from the same letters inside.
    """
    spell = SQLTransformer(statement="SELECT *, split(concat('^', host, '$'), '') AS host_chars, "
                                     "split(concat('^', path, '$'), '') AS path_chars FROM __THIS__")
    stages = [spell]
    for part in ("host", "path"):
        stages += [NGram(n=NGRAM_CHARS, inputCol=f"{part}_chars", outputCol=f"{part}_grams"),
                   HashingTF(numFeatures=HASH_BUCKETS, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_hashed")]
    stages += [VectorAssembler(inputCols=["host_hashed", "path_hashed"], outputCol="features"),
               LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=50)]
    return Pipeline(stages=stages).fit(labelled)


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
               id_column: str = "page_id", url_column: str = "url", training_urls: int = TRAINING_URLS) -> DataFrame:
    """Per row: id, host, path, rule, verdict (allow or block) and blocked_probability.

    A rule's verdict stands. Every other URL gets the model's: block from a
    probability of 0.5. The model learns from `labelled` (host, path, blocked),
    or, without it, from up to `training_urls` different URLs that the rules
    decide, taken in the order of their hash. If these are all of one kind, that
    kind is the verdict; without any, URLs are allowed. A null URL, or one
    without ://, has an empty host and path and is judged like any other.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = parts.where("fits IS NOT NULL").select(
            "host", "path", (F.col("fits.verdict") == "block").cast("double").alias("blocked")).distinct().orderBy(
            F.xxhash64("host", "path"), "host", "path").limit(training_urls)
    labelled = stored(labelled.select("host", "path", F.col("blocked").cast("double")), "labelled-urls")
    kinds = labelled.agg(F.count("*"), F.min("blocked"), F.max("blocked")).first()
    if kinds[0] and kinds[1] != kinds[2]:
        scored = train_url_model(labelled).transform(parts)
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = parts, F.lit(kinds[1] or 0.0)
    return scored.select(
        F.col("id").alias(id_column), "host", "path", F.col("fits.pattern").alias("rule"),
        F.coalesce("fits.verdict", F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"),
        chance.alias("blocked_probability"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, base_dir, "pages"))
