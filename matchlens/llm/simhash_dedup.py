"""Near duplicates by SimHash fingerprints whose blocks of bits are joined."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.components import components
from matchlens.llm.shared import lower_ascii, stored, text_or_empty
from matchlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCKS = 4
PAIRED_BUCKET = 64


def simhash_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (id, fingerprint long): a bit is 1 if more than half of the shingles' hashes have it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Shingles repeat as often as the text repeats them; a shorter text is one
    shingle, an empty or null one has fingerprint 0. Rows that share an id
    count as one text in several parts.

    One long sums two bits' counts, 32 bits apart, so 32 sums serve 64 bits.
    """
    words = F.array_remove(F.split(lower_ascii(text_or_empty(text_column)), r"[ \t-\r]+"), "")
    docs = docs.select(F.col(id_column).alias("id"), words.alias("words"))
    docs = docs.withColumn("words", F.when(F.size("words").between(1, shingle_words - 1),
                                           F.array(F.array_join("words", " "))).otherwise(F.col("words")))
    size = F.size("words")
    parts = [F.slice("words", k + 1, F.greatest(size, F.lit(1))).alias(f"w{k}") for k in range(shingle_words)]
    zipped = F.slice(F.arrays_zip(*parts), F.lit(1), F.greatest(size - (shingle_words - 1), F.lit(1)))
    names = [f"w{k}" for k in range(shingle_words)]
    shingle = F.concat_ws(" ", *(F.col("s")[n] for n in names))
    hashes = docs.select("id", F.explode_outer(zipped).alias("s")).select(
        "id", F.when(F.col("s")["w0"].isNotNull(), F.xxhash64(shingle)).alias("h"))
    lanes = F.lit((1 << 32) + 1)
    sums = hashes.groupBy("id").agg(F.count("h").alias("n"), *(
        F.sum(F.shiftrightunsigned("h", b).bitwiseAND(lanes)).alias(f"b{b}") for b in range(32)))
    bits = []
    for b in range(32):
        low, high = F.col(f"b{b}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"b{b}", 32)
        bits += [F.when(count * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long"))
                 for count, at in ((low, b), (high, b + 32))]
    return sums.select(F.col("id").alias(id_column), reduce(lambda x, y: x.bitwiseOR(y), bits).alias("fingerprint"))


def _block_masks(blocks: int) -> list[int]:
    """Masks of which close fingerprints agree on at least one.

    Of `blocks` blocks of bits, at most MAX_DISTANCE hold a differing bit; the
    masks are all choices of the other blocks.
    """
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - MAX_DISTANCE)]


def _signed(mask: int) -> int:
    """The long that has these 64 bits."""
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(nodes: DataFrame, blocks: int = BLOCKS, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints at MAX_DISTANCE (two) or fewer differing bits.

    `nodes` has one row per distinct fingerprint: node, fingerprint. Fingerprints
    that agree on a choice of blocks share a bucket. In a bucket of up to
    `paired_bucket` members, pairs are compared. Members of larger buckets are
    listed under each value one bit away instead: two of them share such a value
    exactly if they differ in two bits or fewer, and each links to the smallest
    node there, so rows grow with the members and not with their pairs.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in _block_masks(blocks)))
    keyed = nodes.select("node", "fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "node", "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"))
    sizes = stored(keyed.groupBy("choice", "block").agg(F.count("*").alias("members")).where("members > 1"), "block-sizes")
    shared = stored(keyed.join(sizes, ["choice", "block"]), "block-buckets")

    small = shared.where(F.col("members") <= paired_bucket)
    differing = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    pairs = small.alias("x").join(small.alias("y"), ["choice", "block"]).where(
        (F.col("x.node") < F.col("y.node")) & (differing <= MAX_DISTANCE)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    large = shared.where(F.col("members") > paired_bucket).select("node", "fingerprint").distinct()
    near = F.array(F.col("fingerprint"), *(
        F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(64)))
    around = large.select("node", F.explode(near).alias("value"))
    hubs = stored(around.groupBy("value").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1"), "hubs")
    stars = around.join(hubs, "value").where("node > hub").select("hub", "node")
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (id, fingerprint long, component_id): the smallest id reachable over close fingerprints.

    Equal fingerprints are one node, so copies never meet in pairs. Rows with a
    null id are left out, since a group is named by an id.
    """
    prints = stored(simhash_fingerprints(docs.where(F.col(id_column).isNotNull()), id_column, text_column,
                                         shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("node")), "fingerprint-nodes")
    found = nodes.join(components(close_links(nodes)), "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select(id_column, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
