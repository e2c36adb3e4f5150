"""String expressions: key renaming, trimming, name normalisation and similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


END_MARK = "matchlens_end"


def enclosed(text: Column) -> Column:
    """JSON text as the first of two elements of an array; the second is an object with END_MARK.

    Spark's JSON functions stop reading after the first value. Inside an array they
    must read on, so the mark is the second element only if the text is a single value.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]'))


def snake_case_col(col: Column) -> Column:
    """camelCase to snake_case of a string column (`timeCCingOthers` -> `time_c_cing_others`)."""
    first = F.regexp_replace(col, r"(.)([A-Z][a-z]+)", "$1_$2")
    return F.lower(F.regexp_replace(first, r"([a-z0-9])([A-Z])", "$1_$2"))


def normalise_name(col: Column) -> Column:
    """Lower case, trimmed, inner runs of white space collapsed to one blank."""
    return F.lower(F.regexp_replace(trim_ws(col), r"\s+", " "))


def spelling_similarity(a: Column, b: Column) -> Column:
    """100 * (1 - edit distance / length of the longer string), 100 for two empty strings."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(100.0)).otherwise(
        100.0 * (1.0 - F.levenshtein(a, b) / longest))


def numeric_suffix(col: Column) -> Column:
    """The numeric part of an id such as `NA1_5200000000`, as a long."""
    return F.regexp_extract(col, r"(\d+)$", 1).try_cast("long")
