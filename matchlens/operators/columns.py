"""Column-level table helpers: schema normalisation, required columns, imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Standard column names and the names other producers use for them.
STANDARD_NAMES: dict[str, list[str]] = {
    "role": ["role", "team_position", "teamPosition", "position"],
    "champion": ["champion", "champion_name", "championName", "name"],
    "games_played": ["games_played", "total_games_played_in_role", "games", "n_games"],
    "win_rate": ["win_rate", "winrate", "wr"],
    "cluster_id": ["cluster_id", "cluster"],
    "user_id": ["user_id", "puuid", "player_id"],
}


def normalize_schema(df: DataFrame, wanted: Sequence[str],
                     candidates: Mapping[str, Sequence[str]] = STANDARD_NAMES
                     ) -> tuple[DataFrame, dict[str, str | None]]:
    """Rename the first present candidate of each wanted column to its standard name.

    Returns the renamed frame and the mapping standard name -> source column
    (None when no candidate is present).
    """
    mapping: dict[str, str | None] = {}
    out = df
    for name in wanted:
        found = next((c for c in candidates.get(name, [name]) if c in df.columns), None)
        mapping[name] = found
        if found is not None and found != name:
            out = out.withColumnRenamed(found, name)
    return out, mapping


def require_columns(df: DataFrame, required: Sequence[str], context: str) -> None:
    """Raise one error listing every missing column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{context}: missing columns {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("double", "float", "long", "integer", "short")
            and f.name not in exclude]


def impute_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Replace NULL by the column mean (within `by` groups when given)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.select(*[F.coalesce(F.col(c), F.avg(c).over(w)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def normalize_rate(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Coerce a rate to a number and divide it by 100 when its maximum exceeds 100.

    Rescues tables where a 0..100 rate was scaled by 100 twice.
    """
    value = F.col(col).try_cast("double")
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(col, F.when(F.max(value).over(w) > 100, value / 100.0).otherwise(value))


def team_from_participant(participant_id: Column) -> Column:
    """Team id from the participant number: 1-5 play for 100, the rest for 200."""
    return F.when(participant_id <= 5, F.lit(100)).otherwise(F.lit(200))


def format_feature_name(col: Column) -> Column:
    """'avg_gold_per_minute' -> 'Gold Per Minute', 'pct_first_blood' -> '% First Blood'."""
    text = F.regexp_replace(F.regexp_replace(col, r"avg_", ""), r"pct_", "% ")
    return F.initcap(F.regexp_replace(text, "_", " "))
