"""Champion names: accent folding, compact code names and free-text resolution."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import normalise_name, spelling_similarity

FUZZY_THRESHOLD = 80.0
MAX_CATALOGUE_ROWS = 100_000


def _fold_table() -> tuple[str, str]:
    """Precomposed Latin letters and the ASCII letter they decompose to.

    Built by rule from the Unicode decomposition of the Latin-1 Supplement,
    Latin Extended-A/B and Latin Extended Additional blocks.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1 and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def fold_accents(col: Column) -> Column:
    """Drop combining marks and map precomposed accented Latin letters to their base."""
    return F.translate(F.regexp_replace(col, r"\p{M}+", ""), _FOLD_FROM, _FOLD_TO)


def compact_name(col: Column) -> Column:
    """'Dr. Velk' -> 'DrVelk', "Kha'zul" -> 'KhaZul': fold accents, split on runs of
    non-alphanumerics, capitalise each piece's first letter, join."""
    pieces = F.filter(F.split(fold_accents(col), "[^A-Za-z0-9]+"), lambda p: F.length(p) > 0)
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                               F.substring(p, 2, 1 << 30))), "")


def alias_map(catalogue: DataFrame) -> DataFrame:
    """Compact code name per catalogue row and whether it equals the catalogue key."""
    return catalogue.select(
        F.col("champion_id").cast("int"), "champion_key", "display_name",
        compact_name(F.col("display_name")).alias("compact_name"),
        (compact_name(F.col("display_name")) == F.col("champion_key")).alias("key_matches"))


def _choices(catalogue: DataFrame) -> Column:
    """The catalogue as an array literal of (key, normalised name), size-checked.

    Every free-text candidate is compared with every catalogue name; shipping
    the small, bounded catalogue inside the plan keeps this a narrow
    projection instead of a join.
    """
    rows = catalogue.select("champion_key", "display_name").limit(MAX_CATALOGUE_ROWS + 1).collect()
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError(f"catalogue of more than {MAX_CATALOGUE_ROWS} rows is too large to embed")
    return F.array(*[F.struct(F.lit(r[0]).alias("key"), normalise_name(F.lit(r[1])).alias("name"))
                     for r in sorted(rows, key=lambda r: r[0])])


def resolve_names(candidates: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve free text to a catalogue champion: exact, unique prefix, then fuzzy >= 80."""
    choices = _choices(catalogue)
    norm = normalise_name(F.col("candidate"))
    exact = F.filter(choices, lambda c: c["name"] == norm)
    prefix = F.filter(choices, lambda c: c["name"].startswith(norm))
    scored = F.transform(choices, lambda c: F.struct(
        (-spelling_similarity(norm, c["name"])).alias("neg"), c["key"].alias("key"),
        spelling_similarity(norm, c["name"]).alias("sim")))
    best = F.array_min(scored)
    return candidates.select(
        "candidate",
        F.when(F.size(exact) > 0, F.element_at(exact, 1)["key"])
        .when(F.size(prefix) == 1, F.element_at(prefix, 1)["key"])
        .when(best["sim"] >= FUZZY_THRESHOLD, best["key"]).alias("champion_key"),
        F.when(F.size(exact) > 0, F.lit("exact")).when(F.size(prefix) == 1, F.lit("prefix"))
        .when(best["sim"] >= FUZZY_THRESHOLD, F.lit("fuzzy")).otherwise(F.lit("none"))
        .alias("match_type"),
        F.when((F.size(exact) > 0) | (F.size(prefix) == 1), F.lit(100.0))
        .otherwise(best["sim"]).alias("similarity"))
