"""Reference lookups: item id to tags, summoner spell id to name.

Lookups are small dimension tables (the item catalogue has a few hundred
rows). They are turned into map literals so every participant row resolves
its six item slots in one projection, without exploding and regrouping the
fact table. The size is checked first; a lookup beyond the bound is refused
rather than shipped to every task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import snake_case_col

# Summoner spell ids and their names.
SUMMONER_SPELLS = {
    1: "cleanse",
    3: "exhaust",
    4: "flash",
    6: "ghost",
    7: "heal",
    11: "smite",
    12: "teleport",
    14: "ignite",
    21: "barrier",
}

EMPTY_SLOT = 0
ITEM_SLOTS = [f"item{i}" for i in range(6)]
MAX_LOOKUP_ROWS = 100_000


def item_tag_lookup(item_catalog: DataFrame) -> DataFrame:
    """Finished items (builds_into NULL or empty) with snake_case tags, plus slot 0.

    Tags keep catalogue order and repeats.
    """
    finished = (item_catalog
                .filter(F.col("builds_into").isNull() | (F.size("builds_into") == 0))
                .select(F.col("item_id").cast("int").alias("item_id"),
                        F.transform(F.coalesce("tags", F.array().cast("array<string>")),
                                    snake_case_col).alias("tags")))
    empty = item_catalog.sparkSession.createDataFrame(
        [(EMPTY_SLOT, [])], "item_id int, tags array<string>")
    return finished.filter(F.col("item_id") != EMPTY_SLOT).unionByName(empty)


def tag_universe(lookup: DataFrame) -> DataFrame:
    """Distinct tags of the lookup with the number of items carrying each."""
    return (lookup.select("item_id", F.explode(F.array_distinct("tags")).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("items")))


def _checked_rows(df: DataFrame, what: str) -> list:
    """Collect a small table, refusing it when it has more than MAX_LOOKUP_ROWS rows.

    One bounded job: at most MAX_LOOKUP_ROWS + 1 rows ever reach the driver.
    """
    rows = df.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(f"{what} has more than the {MAX_LOOKUP_ROWS} rows allowed "
                         "for an in-plan lookup")
    return rows


def lookup_map(lookup: DataFrame, key: str, value: str) -> Column:
    """A map literal str(key) -> value from a small, size-checked lookup table.

    The map is shipped inside the plan as one JSON text literal that the
    optimizer folds into a constant map; look keys up as strings.
    """
    rows = _checked_rows(lookup.select(key, value), "lookup")
    text = json.dumps({str(r[0]): r[1] for r in rows})
    vtype = lookup.schema[value].dataType.simpleString()
    return F.from_json(F.lit(text), f"map<string,{vtype}>")


def tag_list(lookup: DataFrame) -> list[str]:
    """Sorted distinct tags of a size-checked lookup."""
    rows = _checked_rows(tag_universe(lookup).select("tag"), "tag universe")
    return sorted(r[0] for r in rows)


def spell_name(col: Column) -> Column:
    m = F.create_map(*[x for k, v in SUMMONER_SPELLS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col)
