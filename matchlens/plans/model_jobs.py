"""Alternative clustering models, model selection and preference-based picks, per role."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.numeric import sort_key
from matchlens.operators import role_models
from matchlens.plans import cluster_jobs
from matchlens.plans.feature_jobs import points

K_RANGE = range(3, 9)
# Task-side kernels only reference plain values and role_models, never job
# modules (those hold session state that cannot be shipped to workers).
DEFAULT_K = cluster_jobs.DEFAULT_K
METHODS = ["kmeans", "gmm", "hierarchical", "dbscan"]


def _sweep_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    role, names, _, x = role_models.unpack(pdf)
    rows = []
    for k in K_RANGE:
        if k >= len(names):
            break
        labels = role_models.kmeans(x, k)
        sil = role_models.silhouette(x, labels)
        ch = role_models.calinski_harabasz(x, labels)
        _, _, bic = role_models.gmm(x, k)
        rows.append([role, k, sil, ch, role_models.inertia_of(x, labels), bic])
    out = pd.DataFrame(rows, columns=["team_position", "k", "silhouette", "calinski_harabasz",
                                      "inertia", "gmm_bic"])
    score = out["silhouette"].fillna(-1)
    out["score"] = score
    out["chosen"] = False
    if len(out):
        out.loc[score.idxmax(), "chosen"] = True
    return out


def k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role and k in 3..8: silhouette, Calinski-Harabasz, inertia, mixture BIC, choice."""
    return role_models.per_role(
        points(spark, base_dir), _sweep_kernel,
        "team_position string, k int, silhouette double, calinski_harabasz double, "
        "inertia double, gmm_bic double, score double, chosen boolean")


def _gmm_kernel(role_k: Mapping[str, int]):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        role, names, _, x = role_models.unpack(pdf)
        labels, probs, bic = role_models.gmm(x, role_k.get(role, DEFAULT_K))
        rows = [(role, n, int(labels[i]), [float(p) for p in probs[i]], float(probs[i].max()), bic)
                for i, n in enumerate(names)]
        return pd.DataFrame(rows, columns=["team_position", "champion_name", "cluster",
                                           "probabilities", "max_probability", "bic"])
    return kernel


def gmm_assignment(pts: DataFrame, role_k: Mapping[str, int] = cluster_jobs.ROLE_K) -> DataFrame:
    return role_models.per_role(
        pts, _gmm_kernel(dict(role_k)),
        "team_position string, champion_name string, cluster int, probabilities array<double>, "
        "max_probability double, bic double")


def gmm_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role Gaussian mixture (diagonal covariances): labels, probabilities and BIC."""
    return gmm_assignment(points(spark, base_dir))


def assignment_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champions ranked by entropy of their mixture memberships (hybrid playstyles first)."""
    g = gmm_clusters(spark, base_dir)
    entropy = -F.aggregate(F.transform("probabilities", lambda p: p * F.log(p + F.lit(1e-10))),
                           F.lit(0.0), lambda acc, v: acc + v)
    w = Window.partitionBy("team_position").orderBy(F.col("entropy").desc(), "champion_name")
    return (g.select("team_position", "champion_name", "cluster", "max_probability",
                     entropy.alias("entropy"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def _dbscan_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    role, names, _, x = role_models.unpack(pdf)
    labels, core = role_models.dbscan_auto(x, names)
    return pd.DataFrame([(role, n, int(labels[i]), bool(core[i])) for i, n in enumerate(names)],
                        columns=["team_position", "champion_name", "cluster", "is_core"])


def dbscan_assignment(pts: DataFrame) -> DataFrame:
    return role_models.per_role(
        pts, _dbscan_kernel,
        "team_position string, champion_name string, cluster int, is_core boolean")


def dbscan_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role density clusters with an automatic radius; -1 marks noise."""
    return dbscan_assignment(points(spark, base_dir))


def _bisect_kernel(role_k: Mapping[str, int]):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        role, names, _, x = role_models.unpack(pdf)
        labels = role_models.bisecting(x, role_k.get(role, DEFAULT_K))
        return pd.DataFrame([(role, n, int(labels[i])) for i, n in enumerate(names)],
                            columns=["team_position", "champion_name", "cluster"])
    return kernel


def hierarchical_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role divisive (bisecting k-means) clusters, an alternative to flat k-means."""
    return role_models.per_role(points(spark, base_dir), _bisect_kernel(cluster_jobs.ROLE_K),
                                "team_position string, champion_name string, cluster int")


def _labels_summary(role: str, method: str, x: np.ndarray, labels: np.ndarray) -> list:
    clustered = labels >= 0
    sizes = np.bincount(labels[clustered]) if clustered.any() else np.array([])
    sizes = sizes[sizes > 0]
    sil = role_models.silhouette(x[clustered], labels[clustered]) if clustered.sum() > 2 else None
    smallest = int(sizes.min()) if len(sizes) else 0
    largest = int(sizes.max()) if len(sizes) else 0
    return [role, method, int(len(sizes)), sil, smallest, largest,
            (largest / smallest) if smallest else None, int((~clustered).sum())]


def _compare_kernel(role_k: Mapping[str, int]):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        role, names, _, x = role_models.unpack(pdf)
        k = role_k.get(role, DEFAULT_K)
        fits = {"kmeans": role_models.kmeans(x, k), "gmm": role_models.gmm(x, k)[0],
                "hierarchical": role_models.bisecting(x, k),
                "dbscan": role_models.dbscan_auto(x, names)[0]}
        rows = [_labels_summary(role, m, x, fits[m]) for m in METHODS]
        return pd.DataFrame(rows, columns=["team_position", "method", "clusters", "silhouette",
                                           "smallest", "largest", "balance", "noise_points"])
    return kernel


def cluster_method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role: silhouette, cluster sizes, balance and noise of each clustering method."""
    return role_models.per_role(
        points(spark, base_dir), _compare_kernel(cluster_jobs.ROLE_K),
        "team_position string, method string, clusters int, silhouette double, smallest int, "
        "largest int, balance double, noise_points int")


def _flow_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    role, names, features, x = role_models.unpack(pdf)
    cols = ["team_position", "champion_name", "features_kept", "components", "k", "method",
            "cluster", "valid", "preview"]
    n = len(names)
    if n < 4:
        return pd.DataFrame([(role, nm, len(features), 0, 1, "none", 0, False, [])
                             for nm in names], columns=cols)
    # 1. prune features correlating above 0.95 with an earlier one
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = np.corrcoef(x, rowvar=False)
    keep = [j for j in range(x.shape[1])
            if not any(np.isfinite(corr[i, j]) and abs(corr[i, j]) > 0.95 for i in range(j))]
    xk = x[:, keep]
    # 2. reduce: principal components covering 80 % of the variance
    xc = xk - xk.mean(axis=0)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    ratio = (s ** 2) / max((s ** 2).sum(), 1e-12)
    comps = int(np.searchsorted(np.cumsum(ratio), 0.80) + 1)
    z = xc @ vt[:comps].T
    # 3. sweep k by silhouette, 4. compare methods at that k, 5. keep the best
    best_k, best_score = 2, -np.inf
    for k in K_RANGE:
        if k >= n:
            break
        lab = role_models.kmeans(z, k, starts=5)
        score = role_models.silhouette(z, lab) or -1.0
        if score > best_score:
            best_k, best_score = k, score
    fits = {"kmeans": role_models.kmeans(z, best_k), "gmm": role_models.gmm(z, best_k)[0],
            "hierarchical": role_models.bisecting(z, best_k)}
    method = max(fits, key=lambda m: (role_models.silhouette(z, fits[m]) or -1.0, -METHODS.index(m)))
    labels = fits[method]
    # 6. validate sizes, 7. preview the members closest to each centre
    sizes = np.bincount(labels)
    valid = bool(sizes.min() >= 3 and sizes.max() / sizes.min() <= 5)
    cen = role_models.centres_of(z, labels)
    dist = np.linalg.norm(z - cen[labels], axis=1)
    preview = {}
    for c in range(labels.max() + 1):
        idx = [i for i in np.argsort(dist, kind="mergesort") if labels[i] == c][:5]
        preview[c] = [names[i] for i in idx]
    rows = [(role, nm, len(keep), comps, best_k, method, int(labels[i]), valid,
             preview[int(labels[i])]) for i, nm in enumerate(names)]
    return pd.DataFrame(rows, columns=cols)


def role_clustering_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end per-role study: prune, reduce, sweep k, compare, label, validate, preview."""
    return role_models.per_role(
        points(spark, base_dir), _flow_kernel,
        "team_position string, champion_name string, features_kept int, components int, k int, "
        "method string, cluster int, valid boolean, preview array<string>")


TRAIT_Z = 1.0
MAX_TRAITS = 4


def archetype_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """What sets each cluster of a role apart: the features in which it deviates most.

    A feature is a trait when the cluster's centre lies at least TRAIT_Z standard
    deviations from the mean of the role's clusters, so traits adapt to the role
    and the patch. The largest deviations come first.
    """
    z = F.coalesce("z_among_clusters", F.lit(0.0))
    title = F.regexp_replace(F.regexp_replace("feature", "^(avg|pct_of_games|pct|total)_", ""), "_", " ")
    trait = F.when(F.abs(z) >= TRAIT_Z, F.struct(
        (-F.abs(z)).alias("rank"), F.concat(F.when(z > 0, "high ").otherwise("low "), title).alias("text")))
    found = cluster_jobs.cluster_feature_profile(spark, base_dir).groupBy("team_position", "cluster").agg(
        F.slice(F.sort_array(F.collect_list(trait)), 1, MAX_TRAITS)["text"].alias("traits"))
    return found.withColumn("archetype", F.when(F.size("traits") > 0, F.array_join("traits", ", ")).otherwise("balanced"))


DEFAULT_PREFERENCE_ROLE = "MIDDLE"
DEFAULT_WEIGHTS = {"avg_kills": 1.0, "avg_damage_dealt_to_champions": 1.0, "kda": 0.5}


def preference_weighted(profile: DataFrame, assign: DataFrame, role: str,
                        weights: Mapping[str, float]) -> DataFrame:
    """Clusters of a role ranked by sum(weight * z_among_clusters), best three with members."""
    w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    scored = (profile.filter(F.col("team_position") == role)
              .groupBy("cluster")
              .agg(F.sum(F.coalesce(F.try_element_at(w, F.col("feature")), F.lit(0.0))
                         * F.coalesce(F.col("z_among_clusters"), F.lit(0.0))).alias("score")))
    members = (assign.filter(F.col("team_position") == role).groupBy("cluster")
               .agg(F.array_sort(F.collect_list("champion_name")).alias("members")))
    rank = Window.orderBy(sort_key(F.col("score")).desc(), "cluster")
    return (scored.join(members, "cluster").withColumn("rank", F.row_number().over(rank))
            .filter(F.col("rank") <= 3)
            .select(F.col("rank").cast("int"), "cluster", "score", "members"))


def preference_weighted_clusters(spark: SparkSession, base_dir: str,
                                 role: str = DEFAULT_PREFERENCE_ROLE,
                                 weights: Mapping[str, float] | None = None) -> DataFrame:
    """Best three clusters of a role for stated playstyle weights, with their members."""
    return preference_weighted(cluster_jobs.cluster_feature_profile(spark, base_dir),
                               cluster_jobs.assignment(spark, base_dir), role,
                               weights or DEFAULT_WEIGHTS)


# Preference groups and the features that express each of them.
FEATURE_GROUPS = {
    "damage": ["avg_damage_dealt_to_champions", "pct_of_games_with_highest_damage_dealt"],
    "survivability": ["kda", "avg_deaths"],
    "utility": ["avg_assists", "avg_vision_score", "avg_kill_participation"],
    "farming": ["avg_cs_per_minute", "avg_gold_earned_per_game"],
    "aggression": ["avg_kills", "pct_of_games_first_blood_kill"],
}
DEFAULT_LEVELS = {"damage": "high", "utility": "medium", "survivability": "low"}
LEVEL_TARGETS = {"high": 1.0, "medium": 0.0, "low": -1.0}


def preference_level_recommendation(spark: SparkSession, base_dir: str,
                                    role: str = DEFAULT_PREFERENCE_ROLE,
                                    levels: Mapping[str, str] | None = None,
                                    top_n: int = 5) -> DataFrame:
    """Champions of the clusters that lie closest to high, medium or low levels of feature groups.

    A level is a target for the cluster's mean z-score in the group. Clusters are
    ranked by their root mean square distance to the targets. Each gives at most
    half of the list, rounded up, its most typical members first.
    """
    levels = levels or DEFAULT_LEVELS
    wanted = spark.createDataFrame(
        [(group, feature, LEVEL_TARGETS[level]) for group, level in levels.items() for feature in FEATURE_GROUPS[group]],
        "feature_group string, feature string, target double")
    groups = (cluster_jobs.cluster_feature_profile(spark, base_dir).filter(F.col("team_position") == role)
              .join(F.broadcast(wanted), "feature").groupBy("cluster", "feature_group")
              .agg((F.avg(F.coalesce("z_among_clusters", F.lit(0.0))) - F.first("target")).alias("gap")))
    clusters = groups.groupBy("cluster").agg(F.sqrt(F.avg(F.col("gap") * F.col("gap"))).alias("distance"))
    members = (cluster_jobs.cluster_representatives_all(spark, base_dir).filter(F.col("team_position") == role)
               .filter(F.col("rank") <= (top_n + 1) // 2).withColumnRenamed("rank", "member_rank"))
    order = Window.orderBy("distance", "cluster", "member_rank")
    return (members.join(clusters, "cluster").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top_n).select("rank", "champion_name", "cluster", "distance"))
