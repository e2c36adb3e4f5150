"""Approximate nearest player-champion profiles with random-hyperplane LSH.

Profiles (standardized per role) are unit-normalised; each band hashes a
profile to sign bits of random hyperplanes, so profiles with a small angle
share a band bucket with high probability. The number of bits grows with the
role's size, and the number of bands with the bits, so that neighbours are found
as surely among many profiles as among few. A bucket that is still large (many near-identical profiles)
is split further with more bits of the same band, so buckets stay small
however skewed the profiles are. Each bucket is ranked in its own task (exact
cosine within the bucket, in memory-bounded blocks, top k per member),
candidates from all bands are merged, and the k best are kept; the
similarity of every returned pair is exact.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.numeric import sort_key
from matchlens.functions.vectors import norm
from matchlens.plans.player_jobs import profile_feature_names, standardized_profiles

MIN_BANDS = 16
MAX_BITS = 20
# Profiles at this angle (degrees) share a bucket of some band with at least this chance.
NEIGHBOUR_ANGLE = 30
NEIGHBOUR_CHANCE = 0.98
# Rows whose signatures are computed at once.
SIGNED_ROWS = 1000
TARGET_BUCKET = 512
# Largest similarity block held in memory by one bucket task (matrix cells).
BLOCK_CELLS = 4_000_000


def bands_for(bits: int) -> int:
    """Number of bands with buckets of `bits` bits that finds neighbours with NEIGHBOUR_CHANCE."""
    shared = (1 - NEIGHBOUR_ANGLE / 180) ** bits
    return max(MIN_BANDS, ceil(log(1 - NEIGHBOUR_CHANCE) / log(1 - shared)))


def _hyperplanes(dim: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((bands_for(MAX_BITS) * MAX_BITS, dim))


def _bucket_kernel(k: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["puuid", "champion_name"], kind="mergesort").reset_index(drop=True)
        x = np.array([np.asarray(v, dtype=float) for v in pdf["unit"]])
        n = len(pdf)
        out = []
        if n < 2:
            return pd.DataFrame(columns=["team_position", "puuid", "champion_name",
                                         "other_puuid", "other_champion", "similarity"])
        role = pdf["team_position"].iloc[0]
        rows_per_block = max(1, BLOCK_CELLS // n)
        for start in range(0, n, rows_per_block):
            block = x[start:start + rows_per_block]
            sims = block @ x.T
            for i in range(len(block)):
                row = start + i
                s = sims[i].copy()
                s[row] = -np.inf
                top = np.argsort(-s, kind="mergesort")[:k]
                for j in top:
                    if np.isfinite(s[j]):
                        out.append((role, pdf["puuid"][row], pdf["champion_name"][row],
                                    pdf["puuid"][j], pdf["champion_name"][j], float(s[j])))
        return pd.DataFrame(out, columns=["team_position", "puuid", "champion_name",
                                          "other_puuid", "other_champion", "similarity"])
    return kernel


def _signature_udf(planes: np.ndarray):
    """All MAX_BITS sign bits of each of the first `bands` bands as one integer per band, vectorised."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signatures(units: pd.Series, bands: pd.Series) -> pd.Series:
        weights = 1 << np.arange(MAX_BITS - 1, -1, -1)
        found = []
        for start in range(0, len(units), SIGNED_ROWS):
            x = np.array([np.asarray(u, dtype=float) for u in units[start:start + SIGNED_ROWS]])
            counts = bands[start:start + SIGNED_ROWS].to_numpy()
            signs = (x @ planes[:counts.max() * MAX_BITS].T >= 0).reshape(len(x), -1, MAX_BITS)
            found += [row[:n].tolist() for row, n in zip(signs @ weights, counts)]
        return pd.Series(found, dtype=object)

    return signatures


def _prefix(sig: str, bits: str):
    """The first `bits` of a band signature of MAX_BITS bits."""
    return F.expr(f"shiftright({sig}, {MAX_BITS} - {bits})")


def similar_profiles(profiles: DataFrame, dim: int, k: int = 10, seed: int = 7) -> DataFrame:
    """For every profile, up to k other profiles of its role with high cosine similarity.

    `profiles` has team_position, puuid, champion_name and `vec`, an array of
    `dim` doubles.
    """
    nrm = norm(F.col("vec"))
    unit = profiles.filter(nrm > 0).select(
        "team_position", "puuid", "champion_name",
        F.transform("vec", lambda v: v / nrm).alias("unit"))
    # Bits per role from the role's size, computed in the plan (one row per role).
    role_bits = unit.groupBy("team_position").agg(F.count(F.lit(1)).alias("_size")).select(
        "team_position",
        F.least(F.lit(MAX_BITS), F.greatest(F.lit(1), F.floor(F.log2(F.greatest(
            F.col("_size") / TARGET_BUCKET, F.lit(1.0)))).cast("int") + 1)).alias("bits")
    ).withColumn("bands", F.element_at(F.lit([bands_for(b) for b in range(1, MAX_BITS + 1)]), F.col("bits")))
    planes = np.asarray(_hyperplanes(dim, seed))
    hashed = (unit.join(F.broadcast(role_bits), "team_position")
              .select("team_position", "puuid", "champion_name", "unit", "bits",
                      F.posexplode(_signature_udf(planes)(F.col("unit"), F.col("bands")))
                      .alias("band", "sig"))
              .withColumn("key", _prefix("sig", "bits")))
    if unit.sparkSession.sparkContext.getCheckpointDir():
        # Bucket sizes and bucket members both read the signatures: compute
        # them once and cut the lineage in the shared checkpoint folder.
        hashed = hashed.checkpoint(eager=True)
    # Buckets still larger than the target take more bits of their band.
    sizes = hashed.groupBy("team_position", "band", "bits", "key").agg(
        F.count(F.lit(1)).alias("_n"))
    extra = F.least(F.lit(MAX_BITS) - F.col("bits"),
                    F.greatest(F.lit(0), F.ceil(F.log2(F.col("_n") / TARGET_BUCKET)).cast("int")))
    split = sizes.select("team_position", "band", "key", extra.alias("_extra"))
    buckets = (hashed.join(split, ["team_position", "band", "key"])
               .withColumn("bits", F.col("bits") + F.col("_extra"))
               .withColumn("key", _prefix("sig", "bits"))
               .select("team_position", "puuid", "champion_name", "unit", "band", "bits", "key"))
    cands = buckets.groupBy("team_position", "band", "bits", "key").applyInPandas(
        _bucket_kernel(k), "team_position string, puuid string, champion_name string, "
                           "other_puuid string, other_champion string, similarity double")
    best = (cands.groupBy("team_position", "puuid", "champion_name", "other_puuid",
                          "other_champion").agg(F.max("similarity").alias("similarity")))
    w = Window.partitionBy("team_position", "puuid", "champion_name").orderBy(
        sort_key(F.col("similarity")).desc(), "other_puuid", "other_champion")
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("team_position", "puuid", "champion_name", F.col("rank").cast("int"),
                    "other_puuid", "other_champion", "similarity"))


def approx_similar_players(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every player-champion profile (>= 5 games), its ten most similar profiles."""
    profiles = standardized_profiles(spark, base_dir)
    return similar_profiles(profiles, len(profile_feature_names(spark, base_dir)), k)
