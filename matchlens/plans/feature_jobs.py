"""Feature matrices of champion playstyles and the similarity queries built on them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.numeric import ratio
from matchlens.operators import aggregate, pairs, role_models
from matchlens.plans.aggregation_jobs import (
    CHAMPION_ROLE_AGGREGATION_SQL,
    champion_role_aggregation,
)
from matchlens.sources.silver import stored_once

DERIVED_FEATURES = ["popularity_in_role", "pct_magic_damage", "pct_physical_damage",
                    "pct_true_damage"]
EXCLUDED_FROM_FEATURES = {"total_games_per_champion", "total_wins",
                          "avg_magic_damage_dealt_to_champions",
                          "avg_physical_damage_dealt_to_champions",
                          "avg_true_damage_dealt_to_champions"}
FEATURES = [c for c in aggregate.CORE_COLUMNS if c not in EXCLUDED_FROM_FEATURES] + DERIVED_FEATURES
MIN_ROLE_PLAY_RATE = 10.0
SIMILARITY_FEATURES = 12
MAX_CORRELATION = 0.95


def with_derived(agg: DataFrame) -> DataFrame:
    """Add role popularity and damage-type shares to champion x role rows."""
    role = Window.partitionBy("team_position")
    dmg = F.col("avg_damage_dealt_to_champions")
    return agg.select(
        "*",
        ratio(F.col("total_games_played_in_role"),
              F.sum("total_games_played_in_role").over(role)).alias("popularity_in_role"),
        ratio(F.col("avg_magic_damage_dealt_to_champions"), dmg).alias("pct_magic_damage"),
        ratio(F.col("avg_physical_damage_dealt_to_champions"), dmg).alias("pct_physical_damage"),
        ratio(F.col("avg_true_damage_dealt_to_champions"), dmg).alias("pct_true_damage"))


def feature_matrix(agg: DataFrame, min_play_rate: float = MIN_ROLE_PLAY_RATE) -> DataFrame:
    """Long feature matrix: value (NULL as 0) and its within-role population z-score."""
    rows = with_derived(agg).filter(F.col("role_play_rate") > min_play_rate)
    long = rows.select(
        "team_position", "champion_name",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                     F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value"))
                            for f in FEATURES])).alias("kv")).select(
        "team_position", "champion_name", "kv.feature", "kv.value")
    w = Window.partitionBy("team_position", "feature")
    sd = F.stddev_pop("value").over(w)
    scaled = F.when(sd == 0, F.lit(0.0)).otherwise((F.col("value") - F.avg("value").over(w)) / sd)
    return long.withColumn("scaled_value", F.coalesce(scaled, F.lit(0.0)))


def role_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-role standardized feature matrix of popular champion-roles (long form)."""
    return feature_matrix(champion_role_aggregation(spark, base_dir))


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scaled vector per (role, champion), features in FEATURES order."""
    return role_models.role_vectors(role_feature_matrix(spark, base_dir), FEATURES)


def variance_topk(agg: DataFrame, k: int = SIMILARITY_FEATURES) -> DataFrame:
    """Per role, the k numeric columns with the highest sample variance over champions."""
    numeric = [f.name for f in agg.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer")
               and f.name not in ("champion_id", "total_games_played_in_role")]
    long = agg.select("team_position", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in numeric
    ])).alias("kv")).select("team_position", "kv.feature", "kv.v")
    var = long.groupBy("team_position", "feature").agg(F.var_samp("v").alias("variance"))
    w = Window.partitionBy("team_position").orderBy(F.col("variance").desc_nulls_last(),
                                                    F.col("feature"))
    return (var.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("team_position", F.col("rank").cast("int"), "feature", "variance"))


def feature_variance_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role, the twelve highest-variance features across champions."""
    return variance_topk(champion_role_aggregation(spark, base_dir))


def similar_champions_of(agg: DataFrame, k: int = 5) -> DataFrame:
    """Per role, each champion's k most similar champions by cosine over its top features."""
    top = variance_topk(agg).select("team_position", "feature", "rank")
    cols = [f.name for f in agg.schema.fields
            if f.dataType.typeName() in ("double", "long", "integer")
            and f.name not in ("champion_id", "total_games_played_in_role")]
    long = agg.select("team_position", "champion_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in cols
    ])).alias("kv")).select("team_position", "champion_name", "kv.feature", "kv.value")
    chosen = long.join(top.drop("rank"), ["team_position", "feature"])
    similar = pairs.dot_products(pairs.unit_length(chosen, 1e-12), "similarity")
    return pairs.ranked(similar, "similarity", k, descending=True).select(
        "team_position", "champion_name", "rank", F.col("other_champion").alias("similar_champion"), "similarity")


def similar_champions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role, the five most similar champions by cosine of the similarity features."""
    return similar_champions_of(champion_role_aggregation(spark, base_dir))


def champion_nearest_farthest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role, each champion's three nearest and three farthest by playstyle distance."""
    scaled = role_feature_matrix(spark, base_dir).select(
        "team_position", "champion_name", "feature", F.col("scaled_value").alias("value"))
    gap = F.col("value") - F.col("other_value")
    distances = pairs.pair_sums(scaled, gap * gap, "squares").withColumn("distance", F.sqrt("squares"))
    nearest, farthest = (
        pairs.ranked(distances, "distance", 3, descending=kind == "farthest").withColumn("kind", F.lit(kind))
        for kind in ("nearest", "farthest"))
    return nearest.unionByName(farthest).select(
        "team_position", "champion_name", "kind", "rank", "other_champion", "distance")


def feature_correlations(matrix: DataFrame) -> DataFrame:
    """Pearson correlation `r` of each feature with every earlier one, over the champions of a role.

    Features meet on the champions that have them, and only partial sums are
    shuffled. A feature with a single value in its role has no correlation.
    """
    span = Window.partitionBy("team_position", "feature")
    position = F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature"))
    varied = matrix.where(F.col("feature").isin(FEATURES)).withColumn(
        "varies", F.max("value").over(span) > F.min("value").over(span)).where("varies").select(
        "team_position", "champion_name", "feature", position.alias("position"), "value")
    earlier = varied.select("team_position", "champion_name", F.struct("position", "feature").alias("earlier"),
                            F.col("value").alias("earlier_value"))
    return varied.join(earlier, ["team_position", "champion_name"]).where(F.col("earlier.position") < F.col("position")).groupBy(
        "team_position", "feature", "earlier").agg(F.corr("earlier_value", "value").alias("r"))


def pruned_features(matrix: DataFrame, limit: float = MAX_CORRELATION) -> DataFrame:
    """Per role and feature of a long matrix: whether it stays, and the earliest feature that it follows too closely."""
    strength = F.abs("r")
    first = F.min(F.when(strength > limit, F.col("earlier")))["feature"]
    found = feature_correlations(matrix).groupBy("team_position", "feature").agg(
        first.alias("correlated_with"), F.max(strength).alias("max_abs_corr"))
    return matrix.select("team_position", "feature").distinct().join(found, ["team_position", "feature"], "left").select(
        "team_position", "feature", F.col("correlated_with").isNull().alias("kept"), "correlated_with", "max_abs_corr")


def correlation_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role, drop features correlating above 0.95 in absolute value with an earlier one."""
    return pruned_features(role_feature_matrix(spark, base_dir))


def _variance_ratios(vectors: DataFrame, size: int) -> list[float]:
    """Share of the whole variance that each principal component explains; zeros where nothing varies."""
    champions, varied = vectors.select(F.count("*"), F.count_distinct("vec") > 1).first()
    shown = min(size, champions)
    if not varied:
        return [0.0] * shown
    model = PCA(k=size, inputCol="features", outputCol="components").fit(
        vectors.select(array_to_vector("vec").alias("features")))
    return [float(x) for x in model.explainedVariance.toArray()[:shown]]


def explained_variance(vectors: DataFrame, size: int, wanted: float = 0.8) -> DataFrame:
    """Per role, the variance that each principal component of its vectors explains, and which are needed for `wanted`.

    Spark sums each role's covariance over all tasks; the driver sees a matrix of
    features by features. A role has as many components as champions at most.
    """
    rows = []
    for (role,) in vectors.select("team_position").distinct().collect():
        before = 0.0
        for k, ratio_ in enumerate(_variance_ratios(vectors.where(F.col("team_position") == role), size), 1):
            rows.append((role, k, ratio_, before + ratio_, before < wanted))
            before += ratio_
    return vectors.sparkSession.createDataFrame(
        rows, "team_position string, component int, explained_variance_ratio double, cumulative_ratio double, "
              "needed_for_80 boolean")


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role, explained variance of principal components, and which are needed for 80 percent."""
    return explained_variance(stored_once(points(spark, base_dir), "role-points"), len(FEATURES))


def _factor_kernel(n_factors: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        role, names, features, x = role_models.unpack(pdf)
        n, d = x.shape
        cols = ["team_position", "factor", "feature", "loading", "variance_explained",
                "communality", "kmo_ok", "well_defined"]
        if n < 3:
            return pd.DataFrame(columns=cols)
        corr = np.corrcoef(x, rowvar=False)
        corr = np.nan_to_num(corr, nan=0.0)
        np.fill_diagonal(corr, 1.0)
        m = min(n_factors, d, n - 1)
        # Principal-axis factoring: iterate communalities on the reduced correlation matrix.
        h2 = np.clip(1 - 1 / np.maximum(np.diag(np.linalg.pinv(corr)), 1e-12), 0.0, 1.0)
        for _ in range(100):
            reduced = corr.copy()
            np.fill_diagonal(reduced, h2)
            vals, vecs = np.linalg.eigh(reduced)
            idx = np.argsort(vals)[::-1][:m]
            load = vecs[:, idx] * np.sqrt(np.clip(vals[idx], 0.0, None))
            new = np.clip((load ** 2).sum(axis=1), 0.0, 1.0)
            if np.max(np.abs(new - h2)) < 1e-6:
                h2 = new
                break
            h2 = new
        ve = (load ** 2).sum(axis=0) / d
        rows = []
        for f in range(m):
            strong = int((np.abs(load[:, f]) >= 0.4).sum())
            for j in range(d):
                rows.append((role, f + 1, features[j], float(load[j, f]), float(ve[f]),
                             float(h2[j]), bool(h2[j] >= 0.2), strong >= 2))
        return pd.DataFrame(rows, columns=cols)
    return kernel


def factor_scores(spark: SparkSession, base_dir: str, n_factors: int = 8) -> DataFrame:
    """Per role principal-axis factor analysis: loadings, variance explained, checks.

    communality and kmo_ok flag features the factors explain poorly;
    well_defined marks factors with at least two loadings of |0.4| or more.
    """
    return role_models.per_role(
        points(spark, base_dir), _factor_kernel(n_factors),
        "team_position string, factor int, feature string, loading double, "
        "variance_explained double, communality double, kmo_ok boolean, well_defined boolean")


# Reference SQL (DuckDB) for the feature matrix and the variance ranking.
ROLE_FEATURE_MATRIX_SQL = """
WITH agg AS (""" + CHAMPION_ROLE_AGGREGATION_SQL + """),
d AS (
  SELECT *,
    total_games_played_in_role / sum(total_games_played_in_role) OVER (PARTITION BY team_position)
      AS popularity_in_role,
    CASE WHEN avg_damage_dealt_to_champions <> 0
      THEN avg_magic_damage_dealt_to_champions / avg_damage_dealt_to_champions END
      AS pct_magic_damage,
    CASE WHEN avg_damage_dealt_to_champions <> 0
      THEN avg_physical_damage_dealt_to_champions / avg_damage_dealt_to_champions END
      AS pct_physical_damage,
    CASE WHEN avg_damage_dealt_to_champions <> 0
      THEN avg_true_damage_dealt_to_champions / avg_damage_dealt_to_champions END
      AS pct_true_damage
  FROM agg
), kept AS (SELECT * FROM d WHERE role_play_rate > 10),
long AS (
  UNPIVOT (SELECT team_position, champion_name,
             """ + ", ".join(f"coalesce({f}::DOUBLE, 0.0) AS {f}" for f in FEATURES) + """
           FROM kept)
  ON """ + ", ".join(FEATURES) + """ INTO NAME feature VALUE value
)
SELECT team_position, champion_name, feature, value,
  CASE WHEN stddev_pop(value) OVER w = 0 OR stddev_pop(value) OVER w IS NULL THEN 0.0
       ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS scaled_value
FROM long WINDOW w AS (PARTITION BY team_position, feature)
"""

_VARIANCE_COLUMNS = [c for c in aggregate.CORE_COLUMNS if c != "total_games_played_in_role"]

FEATURE_VARIANCE_TOPK_SQL = (
    "WITH agg AS (" + CHAMPION_ROLE_AGGREGATION_SQL + "),\n"
    "long AS (UNPIVOT (SELECT team_position, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in _VARIANCE_COLUMNS)
    + " FROM agg) ON " + ", ".join(_VARIANCE_COLUMNS) + " INTO NAME feature VALUE v),\n"
    """var AS (SELECT team_position, feature, var_samp(v) AS variance FROM long GROUP BY ALL)
SELECT team_position, rank::INTEGER AS rank, feature, variance FROM (
  SELECT *, row_number() OVER (PARTITION BY team_position
                               ORDER BY variance DESC NULLS LAST, feature) AS rank FROM var
) WHERE rank <= 12
""")

SIMILAR_CHAMPIONS_SQL = (
    "WITH agg AS (" + CHAMPION_ROLE_AGGREGATION_SQL + "),\n"
    "long AS (UNPIVOT (SELECT team_position, champion_name, "
    + ", ".join(f"coalesce({c}::DOUBLE, 0.0) AS {c}" for c in _VARIANCE_COLUMNS)
    + " FROM agg) ON " + ", ".join(_VARIANCE_COLUMNS) + " INTO NAME feature VALUE v),\n"
    "top AS (SELECT * FROM (" + FEATURE_VARIANCE_TOPK_SQL + ") top_rows),\n"
    """vec AS (SELECT l.* FROM long l JOIN top t ON l.team_position = t.team_position
                                        AND l.feature = t.feature),
norms AS (SELECT team_position, champion_name, sqrt(sum(v * v)) AS n FROM vec GROUP BY ALL),
dots AS (
  SELECT a.team_position, a.champion_name, b.champion_name AS other, sum(a.v * b.v) AS d
  FROM vec a JOIN vec b ON a.team_position = b.team_position AND a.feature = b.feature
    AND a.champion_name <> b.champion_name
  GROUP BY ALL
), sims AS (
  SELECT d.team_position, d.champion_name, d.other AS similar_champion,
    d.d / ((na.n + 1e-12) * (nb.n + 1e-12)) AS similarity
  FROM dots d
  JOIN norms na ON na.team_position = d.team_position AND na.champion_name = d.champion_name
  JOIN norms nb ON nb.team_position = d.team_position AND nb.champion_name = d.other
)
SELECT team_position, champion_name, rank::INTEGER AS rank, similar_champion, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY team_position, champion_name
                               ORDER BY round(similarity, 10) DESC, similar_champion) AS rank FROM sims
) WHERE rank <= 5
""")
