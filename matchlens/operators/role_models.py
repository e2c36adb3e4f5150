"""Per-role numeric kernels run inside Spark tasks.

Clustering and similarity work on the champion x role aggregate: one point
per champion and role, so a role holds at most a few hundred points however
much match data was aggregated. Spark groups the points by role
(`groupBy(role).applyInPandas`), every role is fitted in its own task in
parallel, and each task does small dense linear algebra with NumPy. The
guard MAX_POINTS_PER_ROLE refuses groups that are not of that bounded kind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_POINTS_PER_ROLE = 5_000
# Digits kept when ranking computed scores, so exact-arithmetic ties stay ties.
SORT_DIGITS = 10
ROLE = "team_position"
NAME = "champion_name"


def role_vectors(long_df: DataFrame, features: Sequence[str] | None = None,
                 value_col: str = "scaled_value") -> DataFrame:
    """Long (team_position, champion_name, feature, value) to one vector per point.

    Output: team_position, champion_name, features array<string>, vec array<double>,
    with features in `features` order when given, else sorted by name.
    """
    df = long_df
    if features is not None:
        order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
        df = df.withColumn("_o", order)
    else:
        df = df.withColumn("_o", F.lit(0))
    pts = df.groupBy(ROLE, NAME).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_o"), F.col("feature"),
                                             F.col(value_col).cast("double").alias("v")))).alias("_s"))
    return pts.select(ROLE, NAME, F.transform("_s", lambda x: x["feature"]).alias("features"),
                      F.transform("_s", lambda x: x["v"]).alias("vec"))


def unpack(pdf: pd.DataFrame) -> tuple[str, list[str], list[str], np.ndarray]:
    """Role, sorted point names, feature names and the point matrix of one role group."""
    if len(pdf) > MAX_POINTS_PER_ROLE:
        raise ValueError(f"{len(pdf)} points in one role exceed {MAX_POINTS_PER_ROLE}; "
                         "per-role models expect the champion x role aggregate")
    pdf = pdf.sort_values(NAME, kind="mergesort")
    role = str(pdf[ROLE].iloc[0])
    names = [str(n) for n in pdf[NAME]]
    features = list(pdf["features"].iloc[0]) if len(pdf) else []
    x = np.array([np.asarray(v, dtype=float) for v in pdf["vec"]], dtype=float)
    if x.ndim != 2:
        x = x.reshape(len(names), len(features))
    return role, names, features, np.nan_to_num(x, nan=0.0)


def per_role(points: DataFrame, kernel: Callable[[pd.DataFrame], pd.DataFrame],
             schema: str) -> DataFrame:
    """Run `kernel` on each role's points in its own task."""
    return points.groupBy(ROLE).applyInPandas(kernel, schema)


def rank_pairs(names: list[str], score: np.ndarray, k: int, descending: bool) -> list[tuple]:
    """For each point i, the k other points by score (desc or asc), ties by name."""
    out = []
    n = len(names)
    name_rank = np.argsort(np.array(names, dtype=object), kind="mergesort")
    pos = np.empty(n, dtype=int)
    pos[name_rank] = np.arange(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        rounded = np.round(score[i], SORT_DIGITS)
        key = sorted(others, key=lambda j: (-rounded[j] if descending else rounded[j], pos[j]))
        for r, j in enumerate(key[:k], start=1):
            out.append((i, r, j, float(score[i, j])))
    return out


def cosine_matrix(x: np.ndarray, eps: float = 1e-12) -> np.ndarray:
    nrm = np.linalg.norm(x, axis=1) + eps
    return (x @ x.T) / np.outer(nrm, nrm)


def euclidean_matrix(x: np.ndarray) -> np.ndarray:
    """Pairwise distances from coordinate differences (exact zeros and ties)."""
    return np.array([np.linalg.norm(x - x[i], axis=1) for i in range(len(x))]).reshape(
        len(x), len(x))


# ---- k-means -------------------------------------------------------------

def _kmeanspp(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = len(x)
    centres = [x[rng.integers(n)]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2), axis=1)
        total = d2.sum()
        idx = rng.integers(n) if total <= 0 else rng.choice(n, p=d2 / total)
        centres.append(x[idx])
    return np.array(centres, dtype=float)


def _lloyd(x: np.ndarray, centres: np.ndarray, max_iter: int = 300) -> tuple[np.ndarray, float]:
    k = len(centres)
    labels = np.full(len(x), -1)
    for _ in range(max_iter):
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = np.argmin(d2, axis=1)
        # Re-seed empty clusters with the point farthest from its centre.
        for c in range(k):
            if not np.any(new == c):
                far = int(np.argmax(d2[np.arange(len(x)), new]))
                new[far] = c
        if np.array_equal(new, labels):
            break
        labels = new
        centres = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    inertia = float(((x - centres[labels]) ** 2).sum())
    return labels, inertia


def kmeans(x: np.ndarray, k: int, starts: int = 10, seed: int = 42) -> np.ndarray:
    """Labels of the lowest-inertia Lloyd fixed point over seeded k-means++ starts."""
    k = max(1, min(k, len(x)))
    rng = np.random.default_rng(seed)
    best, best_inertia = None, np.inf
    for _ in range(starts):
        labels, inertia = _lloyd(x, _kmeanspp(x, k, rng))
        if inertia < best_inertia - 1e-12:
            best, best_inertia = labels, inertia
    return _canonical(best)


def _canonical(labels: np.ndarray) -> np.ndarray:
    """Renumber clusters by first appearance (points are in name order)."""
    mapping: dict[int, int] = {}
    for lab in labels:
        mapping.setdefault(int(lab), len(mapping))
    return np.array([mapping[int(lab)] for lab in labels])


def centres_of(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([x[labels == c].mean(axis=0) for c in range(labels.max() + 1)])


def inertia_of(x: np.ndarray, labels: np.ndarray) -> float:
    return float(((x - centres_of(x, labels)[labels]) ** 2).sum())


def silhouette(x: np.ndarray, labels: np.ndarray) -> float | None:
    k = len(set(labels.tolist()))
    if k < 2 or k >= len(x):
        return None
    d = euclidean_matrix(x)
    s = []
    for i in range(len(x)):
        same = labels == labels[i]
        if same.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def calinski_harabasz(x: np.ndarray, labels: np.ndarray) -> float | None:
    k = len(set(labels.tolist()))
    n = len(x)
    if k < 2 or n <= k:
        return None
    mean = x.mean(axis=0)
    b = w = 0.0
    for c in set(labels.tolist()):
        pts = x[labels == c]
        cen = pts.mean(axis=0)
        b += len(pts) * float(((cen - mean) ** 2).sum())
        w += float(((pts - cen) ** 2).sum())
    return None if w == 0 else (b / (k - 1)) / (w / (n - k))


# ---- Gaussian mixture (diagonal covariances, EM) --------------------------

def gmm(x: np.ndarray, k: int, seed: int = 42, max_iter: int = 200,
        reg: float = 1e-6) -> tuple[np.ndarray, np.ndarray, float]:
    """Labels, membership probabilities and BIC of a diagonal Gaussian mixture."""
    n, d = x.shape
    k = max(1, min(k, n))
    labels = kmeans(x, k, starts=3, seed=seed)
    resp = np.eye(k)[labels]
    loglik = -np.inf
    for _ in range(max_iter):
        nk = resp.sum(axis=0) + 1e-12
        weights = nk / n
        means = (resp.T @ x) / nk[:, None]
        var = (resp.T @ (x * x)) / nk[:, None] - means ** 2 + reg
        var = np.maximum(var, reg)
        logp = (-0.5 * (((x[:, None, :] - means[None]) ** 2) / var[None]).sum(axis=2)
                - 0.5 * np.log(2 * np.pi * var).sum(axis=1)[None] + np.log(weights)[None])
        top = logp.max(axis=1, keepdims=True)
        norm = top + np.log(np.exp(logp - top).sum(axis=1, keepdims=True))
        resp = np.exp(logp - norm)
        new = float(norm.sum())
        if abs(new - loglik) < 1e-8 * max(1.0, abs(new)):
            loglik = new
            break
        loglik = new
    params = k * (2 * d) + (k - 1)
    bic = -2.0 * loglik + params * np.log(n)
    return resp.argmax(axis=1), resp, float(bic)


# ---- divisive hierarchical clustering -------------------------------------

def bisecting(x: np.ndarray, k: int, seed: int = 42) -> np.ndarray:
    """Top-down clustering: repeatedly split the cluster with the largest SSE in two."""
    k = max(1, min(k, len(x)))
    labels = np.zeros(len(x), dtype=int)
    while labels.max() + 1 < k:
        sse = [(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum(), c)
               for c in range(labels.max() + 1) if (labels == c).sum() >= 2]
        if not sse:
            break
        _, worst = max(sse)
        idx = np.where(labels == worst)[0]
        sub = kmeans(x[idx], 2, starts=5, seed=seed)
        labels[idx[sub == 1]] = labels.max() + 1
    return _canonical(labels)


# ---- DBSCAN ------------------------------------------------------------

def dbscan_auto(x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Density clusters with eps = 90th percentile of the m-th nearest distance."""
    n = len(x)
    m = max(3, n // 20)
    d = euclidean_matrix(x)
    kth = np.sort(d, axis=1)[:, min(m, n) - 1]
    eps = float(np.percentile(kth, 90))
    core = (d <= eps).sum(axis=1) >= m
    comp = -np.ones(n, dtype=int)
    cid = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = cid
            while stack:
                j = stack.pop()
                for t in np.where((d[j] <= eps) & core & (comp < 0))[0]:
                    comp[t] = cid
                    stack.append(t)
            cid += 1
    # Number components by their smallest member name (points are in name order).
    order = {}
    for i in range(n):
        if core[i] and comp[i] not in order:
            order[comp[i]] = len(order)
    labels = np.array([order[c] if c >= 0 else -1 for c in comp])
    for i in range(n):
        if not core[i]:
            near = np.where(core & (d[i] <= eps))[0]
            if len(near):
                best = min(near, key=lambda j: (d[i, j], labels[j]))
                labels[i] = labels[best]
    # Renumber by smallest champion name over all members.
    first: dict[int, int] = {}
    for i in range(n):
        if labels[i] >= 0 and labels[i] not in first:
            first[labels[i]] = len(first)
    return np.array([first[lab] if lab >= 0 else -1 for lab in labels]), core
