"""Document fingerprints by consistent weighted sampling, and how alike two of them are."""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.shared import lower_ascii, text_or_empty
from matchlens.sources.tables import read_table

SAMPLES = 32
# The first arrival of a text comes after this many mean waits once in 4e15 samples.
LATEST_WAITS = 36.0
SMALLEST_ID = -(1 << 63)


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number within (0, 1) from `width` bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part.cast("double") + 0.5) / float(1 << width)


def _sample(term: Column, weight: Column, log_weight: Column, number: int | Column,
            total: Column | None) -> Column:
    """The logarithm of the term's arrival in sample `number`; the smallest arrival wins.

    With r and c drawn from Gamma(2, 1) and b from the unit interval, all fixed
    by term and sample number, t = floor(ln(weight) / r + b), and the arrival is
    c * exp(-r * (t - b + 1)). The same term wins with the same t in two texts at
    a rate equal to their generalised Jaccard similarity.

    The first arrival among weights that add up to `total` is exponential with
    mean 1 / total. A term that a bound without logarithms shows to arrive much
    later than that can't win, and gets null.
    """
    first = F.xxhash64(term, F.lit(number))
    second = F.xxhash64(term, F.lit(-1 - number))
    r_odds = _uniform(first, 0, 21) * _uniform(first, 21, 21)
    b = _uniform(first, 42, 22)
    c_odds = _uniform(second, 0, 31) * _uniform(second, 31, 31)
    r = -F.log(r_odds)
    # Most words occur once. For them t = 0, which saves a logarithm.
    waited = F.when(weight == 1, r * (1 - b)).otherwise(r * (F.floor(log_weight / r + b) - b + 1))
    arrival = F.log(-F.log(c_odds)) - waited
    if total is None:
        return arrival
    # -ln(x) >= 2(1 - x)/(1 + x), and exp(-r(t - b + 1)) >= exp(-r)/weight; for weight 1, where t = 0,
    # it is a weighted geometric mean of exp(-r) and 1, which is at least their harmonic mean.
    shrunk = F.when(weight == 1, r_odds / (1 - b + b * r_odds)).otherwise(r_odds / weight)
    return F.when(2 * (1 - c_odds) * shrunk * total <= LATEST_WAITS * (1 + c_odds), arrival)


def signatures(terms: DataFrame, keys: list[str], samples: int = SAMPLES, total: str | None = None) -> DataFrame:
    """One row per `keys` with `signature`, an array of `samples` winning arrivals.

    `terms` has the keys, `term` (long) and `weight` (above 0). An arrival is
    different for every term and t, so equal arrivals mean the same winner. A key
    whose terms are all null has a signature of zeros. `total` names a column with
    the sum of the key's weights, where it is known; it saves most of the work.

    More than SAMPLES samples are taken as several rows of a key, so that the plan
    stays as short as for SAMPLES.
    """
    terms = terms.withColumn("weight", F.col("weight").cast("double")).withColumn("log_weight", F.log("weight"))
    if samples <= SAMPLES:
        return _lowest(terms, keys, samples, 0, total)
    parts = terms.withColumn("first_sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1), F.lit(SAMPLES))))
    signed = _lowest(parts, [*keys, "first_sample"], SAMPLES, F.col("first_sample"), total)
    in_order = F.array_sort(F.collect_list(F.struct("first_sample", "signature")))["signature"]
    return signed.groupBy(keys).agg(F.slice(F.flatten(in_order), 1, samples).alias("signature"))


def _lowest(terms: DataFrame, keys: list[str], samples: int, first: int | Column, total: str | None) -> DataFrame:
    """The smallest arrivals of each key in `samples` samples from number `first` on."""
    lowest = terms.groupBy(keys).agg(*(
        F.min(_sample(F.col("term"), F.col("weight"), F.col("log_weight"), first + k, F.col(total) if total else None)
              ).alias(f"s{k}") for k in range(samples)))
    return lowest.select(*keys, F.array(*(F.coalesce(f"s{k}", F.lit(0.0)) for k in range(samples))).alias("signature"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    same = F.zip_with(one, other, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size(one)


def signature_text(signature: Column) -> Column:
    """Eight hexadecimal digits for each sample."""
    digits = F.transform(signature, lambda x: F.lpad(F.hex(F.xxhash64(x).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply `use` to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_terms(text: Column) -> Column:
    """Array of (term, weight, total): every different word's hash, how often it occurs, and the number of all words.

    Null without words. Hashes are sorted, so that each term is a run whose length is its weight.
    """
    words = F.array_remove(F.split(lower_ascii(text), r"[ \t-\r]+"), "")

    def runs(hashes: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1),
                         lambda k: (k == 0) | (F.get(hashes, k) != F.get(hashes, k - 1)))
        return _with(first, lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(hashes, start).alias("term"),
            (F.coalesce(F.get(starts, k + 1), F.size(hashes)) - start).alias("weight"),
            F.size(hashes).alias("total"))))

    return _with(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))),
                 lambda hashes: F.when(F.size(hashes) > 0, runs(hashes)))


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds lie below the value, by groups first, so that few are compared."""
    if not bounds:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    groups = [bounds[k:k + width] for k in range(0, len(bounds), width)]
    full = F.size(F.filter(F.lit([g[-1] for g in groups]), lambda x: x < value))
    inner = F.get(F.array(*(F.lit(g) for g in groups)), full)
    return full * width + F.coalesce(F.size(F.filter(inner, lambda x: x < value)), F.lit(0))


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """Add the text of the next row by descending id; after the last row comes the first.

    Expects id and text. Ids are cut into ranges of about equal numbers of rows,
    one group each. The first row of every range is also sent, as a guest, to the
    range before it, whose last row needs it. So texts are shuffled once, and no
    group holds more than a range.
    """
    keyed = docs.select(F.coalesce("id", F.lit(SMALLEST_ID)).cast("long").alias("key"), "id", "text")
    cuts = keyed.select(F.percentile_approx("key", F.lit([k / ranges for k in range(1, ranges)]), F.lit(100 * ranges))
                        ).first()[0] if ranges > 1 else []
    number = _range_number(F.col("key"), sorted(set(cuts or [])))
    tops = sorted(keyed.groupBy(number.alias("range")).agg(F.max("key").alias("top")).collect())
    hosts = [(row.top, tops[(k + 1) % len(tops)].range) for k, row in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(hosts, "key long, host int")
    placed = keyed.join(F.broadcast(guests), "key", "left").select(
        "key", "id", "text", F.explode(F.array_compact(F.array(
            F.struct(number.alias("range"), F.lit(False).alias("guest")),
            F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))))
        ).alias("place")).select("key", "id", "text", "place.*")
    in_order = Window.partitionBy("range").orderBy("guest", F.desc("key"))
    return placed.withColumn("next_text", F.lead("text").over(in_order)).withColumn(
        "place", F.row_number().over(in_order))


def edit_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and a half-edited version of it, and compare them.

    The edited text has the last half of the characters replaced by as many from
    the start of the next text, by descending id. Returns per row: id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next,
    the likeness to the edited text and to the next text.

    A null text counts as empty. Texts without words are all alike. A null id is
    ordered last; rows that repeat an id stand side by side, in any order. In a
    table of one row, that row is its own next.
    """
    spark = docs.sparkSession
    ranges = ranges or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next_text(docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")), ranges)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    own = F.struct("text", F.length("text").cast("long").alias("n_chars"), F.lit("").alias("digest"))
    changed = F.struct(edited.alias("text"), F.lit(0).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("digest"))
    versions = pairs.select("range", "place", "guest", "id", F.posexplode(F.array(own, changed)).alias("version", "of"))
    keys = ["range", "place", "guest", "id", "version", "n_chars", "digest"]
    terms = versions.select(*keys[:5], "of.n_chars", "of.digest", F.explode_outer(word_terms(F.col("of.text"))).alias("t")
                            ).select(*keys, "t.term", "t.weight", "t.total")
    both = signatures(terms, keys, total="total").groupBy("range", "place", "guest", "id").agg(
        F.max("n_chars").alias("n_chars"), F.max("digest").alias("edited_sha256"),
        F.max(F.when(F.col("version") == 0, F.col("signature"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("signature"))).alias("edited"))
    beside = both.withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("place")))
    return beside.where("NOT guest").select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", signature_text(F.col("own")).alias("fingerprint"),
        signature_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return edit_fingerprints(read_table(spark, base_dir, "documents"))
