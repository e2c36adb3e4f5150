"""Per-role playstyle clustering and the cluster reports built on an assignment.

The clustering job fits k-means per role (every role in its own task). Every
report below takes an assignment (team_position, champion_name, cluster) and
the long feature matrix and is plain Spark SQL: centres are group averages,
residuals are joins, ranks are windows over bounded partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.numeric import sort_key
from matchlens.operators import pairs, role_models
from matchlens.plans.feature_jobs import points, role_feature_matrix
from matchlens.sources.silver import derived_table

# Number of k-means clusters per role.
ROLE_K = {"JUNGLE": 8, "TOP": 9, "MIDDLE": 9, "BOTTOM": 6, "UTILITY": 5}
DEFAULT_K = 6
TOP_FEATURES = 10

PAIR = "array<struct<name:string,value:double>>"
# Bump when the clustering changes so written assignments are rebuilt.
CLUSTERING_VERSION = "kmeans-v1"


def _kmeans_kernel(role_k: Mapping[str, int], starts: int, seed: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        role, names, features, x = role_models.unpack(pdf)
        labels = role_models.kmeans(x, role_k.get(role, DEFAULT_K), starts=starts, seed=seed)
        centres = role_models.centres_of(x, labels)
        resid = x - centres[labels]
        dist = np.linalg.norm(resid, axis=1)
        rounded = np.round(resid, 3)
        order = np.argsort(np.array(features, dtype=object), kind="mergesort")
        rows = []
        for i, name in enumerate(names):
            pairs = [(features[j], float(rounded[i, j])) for j in order]
            strong = sorted(pairs, key=lambda p: (-p[1], p[0]))[:TOP_FEATURES]
            weak = sorted(pairs, key=lambda p: (p[1], p[0]))[:TOP_FEATURES]
            rows.append((role, name, int(labels[i]), float(dist[i]),
                         [{"name": a, "value": b} for a, b in strong],
                         [{"name": a, "value": b} for a, b in weak]))
        return pd.DataFrame(rows, columns=["team_position", "champion_name", "cluster",
                                           "distance", "strengths", "weaknesses"])
    return kernel


def kmeans_assignment(pts: DataFrame, role_k: Mapping[str, int] = ROLE_K, starts: int = 10,
                      seed: int = 42) -> DataFrame:
    return role_models.per_role(
        pts, _kmeans_kernel(dict(role_k), starts, seed),
        f"team_position string, champion_name string, cluster int, distance double, "
        f"strengths {PAIR}, weaknesses {PAIR}")


def role_clustering_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role k-means clusters with distance to centre and top-10 strengths/weaknesses.

    The result is written once per input snapshot; every cluster report reads
    that written assignment.
    """
    return derived_table(spark, base_dir, "role_clusters", CLUSTERING_VERSION,
                         ("match_batches",), lambda: kmeans_assignment(points(spark, base_dir)))


def assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return role_clustering_job(spark, base_dir).select("team_position", "champion_name", "cluster")


def centres(matrix: DataFrame, assign: DataFrame) -> DataFrame:
    """Mean scaled (and unscaled) value per (role, cluster, feature), with cluster sizes."""
    return (matrix.join(assign, ["team_position", "champion_name"])
            .groupBy("team_position", "cluster", "feature")
            .agg(F.avg("scaled_value").alias("centre"), F.avg("value").alias("mean_value"),
                 F.count(F.lit(1)).alias("size")))


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role and cluster: centroid top-10 strengths and weaknesses, rounded to 3."""
    c = centres(role_feature_matrix(spark, base_dir), assignment(spark, base_dir))
    item = F.struct(F.col("feature").alias("name"), F.round("centre", 3).alias("value"))
    g = c.groupBy("team_position", "cluster").agg(F.collect_list(item).alias("_p"))
    strong = F.slice(F.array_sort("_p", lambda a, b: F.when(a["value"] > b["value"], -1)
                                  .when(a["value"] < b["value"], 1)
                                  .otherwise(F.when(a["name"] < b["name"], -1)
                                             .when(a["name"] > b["name"], 1).otherwise(0))),
                     1, TOP_FEATURES)
    weak = F.slice(F.array_sort("_p", lambda a, b: F.when(a["value"] < b["value"], -1)
                                .when(a["value"] > b["value"], 1)
                                .otherwise(F.when(a["name"] < b["name"], -1)
                                           .when(a["name"] > b["name"], 1).otherwise(0))),
                   1, TOP_FEATURES)
    return g.select("team_position", "cluster", strong.alias("strengths"), weak.alias("weaknesses"))


def flatten_pairs(df: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """strengths/weaknesses arrays to strength_i_name/value, weakness_i_name/value columns."""
    cols = []
    for kind, src in (("strength", "strengths"), ("weakness", "weaknesses")):
        for i in range(1, k + 1):
            cols += [F.element_at(src, i)["name"].alias(f"{kind}_{i}_name"),
                     F.element_at(src, i)["value"].alias(f"{kind}_{i}_value")]
    return df.select(*[c for c in df.columns if c not in ("strengths", "weaknesses")], *cols)


def write_cluster_outputs(spark: SparkSession, base_dir: str, out_dir: str,
                          mode: str = "errorifexists") -> None:
    """Write per-role cluster profiles and champion residual tables as CSV (flattened).

    `mode` is the Spark save mode; pass "overwrite" to replace earlier outputs.
    """
    flatten_pairs(cluster_profiles(spark, base_dir)).write.mode(mode).partitionBy(
        "team_position").option("header", True).csv(f"{out_dir}/cluster_profiles")
    flatten_pairs(role_clustering_job(spark, base_dir)).write.mode(mode).partitionBy(
        "team_position").option("header", True).csv(f"{out_dir}/champion_residuals")


def _sizes(assign: DataFrame) -> DataFrame:
    return assign.groupBy("team_position", "cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list("champion_name")).alias("members"))


def separation_index(matrix: DataFrame, assign: DataFrame) -> DataFrame:
    """Calinski-Harabasz index per role: spread between clusters against spread within them; NULL where it is undefined.

    Both spreads are sums over features of what each cluster's mean and variance
    say, so only these are shuffled.
    """
    role_feature = Window.partitionBy("team_position", "feature")
    parts = matrix.join(assign, ["team_position", "champion_name"]).groupBy("team_position", "feature", "cluster").agg(
        F.count("*").alias("n"), F.avg("scaled_value").alias("mean"), F.var_pop("scaled_value").alias("variance"))
    middle = F.sum(F.col("n") * F.col("mean")).over(role_feature) / F.sum("n").over(role_feature)
    spreads = parts.withColumn("gap", F.col("mean") - middle).groupBy("team_position").agg(
        F.sum(F.col("n") * F.col("gap") * F.col("gap")).alias("between"), F.sum(F.col("n") * F.col("variance")).alias("within"))
    counts = assign.groupBy("team_position").agg(F.count("*").alias("n"), F.count_distinct("cluster").alias("k"))
    index = F.try_divide(F.try_divide("between", F.col("k") - 1), F.try_divide(F.col("within"), F.col("n") - F.col("k")))
    return spreads.join(counts, "team_position").select(
        "team_position", F.when((F.col("k") > 1) & (F.col("within") > 0), index).alias("calinski_harabasz"))


def validation_of(matrix: DataFrame, assign: DataFrame) -> DataFrame:
    """Size, share and balance of each cluster, and its role's separation index."""
    sizes = _sizes(assign)
    role = Window.partitionBy("team_position")
    ch = separation_index(matrix, assign)
    v = sizes.select(
        "team_position", "cluster", "size", "members",
        (F.col("size") / F.sum("size").over(role)).alias("share"),
        (F.max("size").over(role) / F.min("size").over(role)).alias("imbalance"),
        F.min("size").over(role).alias("_smallest"))
    return (v.join(ch, "team_position", "left")
            .select("team_position", "cluster", "size", "share", "imbalance",
                    ((F.col("_smallest") >= 3) & (F.col("imbalance") <= 5)).alias("valid"),
                    "calinski_harabasz", "members"))


def cluster_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role and cluster: size, share, balance checks and the role's Calinski-Harabasz."""
    return validation_of(role_feature_matrix(spark, base_dir), assignment(spark, base_dir))


def closest_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three nearest other clusters by centre distance, with the role's separation stats."""
    c = centres(role_feature_matrix(spark, base_dir), assignment(spark, base_dir))
    a = c.select("team_position", "cluster", "feature", "centre")
    b = a.select("team_position", F.col("cluster").alias("other_cluster"), "feature",
                 F.col("centre").alias("other_centre"))
    # Centres per role are few (k <= 9), so the centre pairs are bounded by k^2.
    d = (a.join(b, ["team_position", "feature"]).filter(F.col("cluster") != F.col("other_cluster"))
         .groupBy("team_position", "cluster", "other_cluster")
         .agg(F.sqrt(F.sum((F.col("centre") - F.col("other_centre")) ** 2)).alias("distance")))
    sep = d.filter(F.col("cluster") < F.col("other_cluster")).groupBy("team_position").agg(
        F.avg("distance").alias("mean_separation"), F.min("distance").alias("min_separation"))
    w = Window.partitionBy("team_position", "cluster").orderBy(sort_key(F.col("distance")), "other_cluster")
    ranked = d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
    return ranked.join(sep, "team_position", "left").select(
        "team_position", "cluster", F.col("rank").cast("int"), "other_cluster", "distance",
        "mean_separation", "min_separation")


def profile_of(matrix: DataFrame, assign: DataFrame) -> DataFrame:
    c = centres(matrix, assign)
    role_feat = Window.partitionBy("team_position", "feature")
    role_mean = (matrix.groupBy("team_position", "feature")
                 .agg(F.avg("value").alias("_role_mean")))
    sd = F.stddev_samp("centre").over(role_feat)
    prof = (c.join(role_mean, ["team_position", "feature"])
            .select("team_position", "cluster", "feature", "centre",
                    (F.col("centre") - F.avg("centre").over(role_feat)).alias("driver"),
                    sd.alias("_sd"),
                    F.when(F.col("_role_mean") != 0,
                           100.0 * (F.col("mean_value") - F.col("_role_mean"))
                           / F.abs(F.col("_role_mean"))).alias("pct_diff"),
                    (F.max("centre").over(role_feat) - F.min("centre").over(role_feat))
                    .alias("importance")))
    prof = prof.withColumn("z_among_clusters",
                           F.when(F.col("_sd") != 0, F.col("driver") / F.col("_sd")))
    w = Window.partitionBy("team_position", "cluster").orderBy(sort_key(F.abs("driver")).desc(), "feature")
    return prof.select("team_position", "cluster", "feature", "centre", "driver",
                       "z_among_clusters", "pct_diff", "importance",
                       F.row_number().over(w).cast("int").alias("driver_rank"))


def cluster_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster and feature: centre, driver, z among clusters, pct diff and importance."""
    return profile_of(role_feature_matrix(spark, base_dir), assignment(spark, base_dir))


def defining_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three features with the largest |centre| per cluster, High or Low."""
    c = centres(role_feature_matrix(spark, base_dir), assignment(spark, base_dir))
    w = Window.partitionBy("team_position", "cluster").orderBy(sort_key(F.abs("centre")).desc(), "feature")
    return (c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
            .select("team_position", "cluster", F.col("rank").cast("int"), "feature", "centre",
                    F.when(F.col("centre") > 0, "High").otherwise("Low").alias("direction")))


def cluster_feature_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean within-cluster coefficient of variation per role and feature."""
    m = role_feature_matrix(spark, base_dir).join(assignment(spark, base_dir),
                                                  ["team_position", "champion_name"])
    per = (m.groupBy("team_position", "feature", "cluster")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("sd"))
           .filter((F.col("n") >= 2) & (F.col("mean") != 0))
           .withColumn("cv", F.col("sd") / F.abs("mean")))
    feats = m.select("team_position", "feature").distinct()
    agg = per.groupBy("team_position", "feature").agg(
        F.count(F.lit(1)).cast("int").alias("clusters_used"), F.avg("cv").alias("mean_cv"))
    return (feats.join(agg, ["team_position", "feature"], "left")
            .select("team_position", "feature",
                    F.coalesce("clusters_used", F.lit(0)).cast("int").alias("clusters_used"),
                    "mean_cv",
                    F.coalesce(F.col("mean_cv") > 0.5, F.lit(False)).alias("problematic")))


def cluster_representatives_all(spark: SparkSession, base_dir: str,
                                exclude: str | None = None) -> DataFrame:
    """Every member ranked by squared residual from its cluster centre (1 = most typical)."""
    matrix = role_feature_matrix(spark, base_dir)
    assign = assignment(spark, base_dir)
    c = centres(matrix, assign).select("team_position", "cluster", "feature", "centre")
    score = (matrix.join(assign, ["team_position", "champion_name"])
             .join(c, ["team_position", "cluster", "feature"])
             .groupBy("team_position", "cluster", "champion_name")
             .agg(F.sum((F.col("scaled_value") - F.col("centre")) ** 2).alias("score")))
    if exclude is not None:
        score = score.filter(F.col("champion_name") != exclude)
    w = Window.partitionBy("team_position", "cluster").orderBy(sort_key(F.col("score")), "champion_name")
    return score.withColumn("rank", F.row_number().over(w).cast("int"))


def cluster_representatives(spark: SparkSession, base_dir: str,
                            exclude: str | None = None) -> DataFrame:
    """Per cluster, the three members closest to the centre (smallest squared residual)."""
    return (cluster_representatives_all(spark, base_dir, exclude).filter(F.col("rank") <= 3)
            .select("team_position", "cluster", "rank", "champion_name", "score"))


def residual_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """0..1 similarity of every ordered champion pair of a role from log-scaled residuals.

    A name among both strengths and weaknesses counts with its value as a
    strength. A champion whose residuals are all 0 has similarity 0 to all others.
    """
    found = role_clustering_job(spark, base_dir).select("team_position", "champion_name", F.explode(F.concat(
        F.transform("strengths", lambda p: F.struct(p["name"].alias("feature"), p["value"].alias("strength"),
                                                    F.lit(None).cast("double").alias("weakness"))),
        F.transform("weaknesses", lambda p: F.struct(p["name"].alias("feature"), F.lit(None).cast("double").alias("strength"),
                                                     p["value"].alias("weakness"))))).alias("r"))
    residual = F.coalesce(F.max("r.strength"), F.max("r.weakness"))
    profiles = found.groupBy("team_position", "champion_name", F.col("r.feature").alias("feature")).agg(
        (F.signum(residual) * F.log1p(F.abs(residual))).alias("value"))
    return pairs.dot_products(pairs.unit_length(pairs.with_presence(profiles)), "cosine").select(
        "team_position", "champion_name", "other_champion",
        F.coalesce((F.col("cosine") + 1) / 2, F.lit(0.0)).alias("similarity"))
