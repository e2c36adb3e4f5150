"""Participant enrichment: dragon timing flags, item tags, spell names, role-only metrics.

All derived columns are projections of the participant row (plus map literals
from the small lookups), so enrichment is narrow and stays in whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.lookups import EMPTY_SLOT, ITEM_SLOTS, spell_name

# First dragon takedown windows in seconds since game start (inclusive bounds).
DRAGON_WINDOWS = {
    "first_drag_takedown_min_5_to_7": (301, 420),
    "first_drag_takedown_min_7_to_11": (421, 660),
    "first_drag_takedown_min_11_to_15": (661, 900),
}
LATE_DRAGON_FLAG = "first_drag_takedown_min_15_plus"
LATE_DRAGON_AFTER = 900

JUNGLE_ONLY = {
    "jungler_kills_early_jungle": "challenges_jungler_kills_early_jungle",
    "kills_on_laners_early_jungle_as_jungler": "challenges_kills_on_laners_early_jungle_as_jungler",
    "more_enemy_jungle_cs_than_opponent_as_jungler": "challenges_more_enemy_jungle_than_opponent",
}
SUPPORT_ONLY = {
    "complete_support_quest_in_time": "challenges_complete_support_quest_in_time",
}
LANER_ONLY = {
    "kills_on_other_lanes_early_as_laner": "challenges_kills_on_other_lanes_early_jungle_as_laner",
    "takedowns_in_all_lanes_early_as_laner":
        "challenges_get_takedowns_in_all_lanes_early_jungle_as_laner",
}
ROLE_ONLY = [(JUNGLE_ONLY, ["JUNGLE"]), (SUPPORT_ONLY, ["UTILITY"]),
             (LANER_ONLY, ["TOP", "MIDDLE", "BOTTOM"])]

ENRICHMENT_COLUMNS = (["had_dragon_takedown", *DRAGON_WINDOWS, LATE_DRAGON_FLAG, "item_tags",
                       "items_completed", "summoner_spell_1", "summoner_spell_2"]
                      + [n for spec, _ in ROLE_ONLY for n in spec])


def dragon_flags(t: Column) -> list[Column]:
    """0/1 flags: any takedown, and which window the first takedown fell in."""
    flags = [F.when(t.isNotNull(), 1).otherwise(0).alias("had_dragon_takedown")]
    for name, (lo, hi) in DRAGON_WINDOWS.items():
        flags.append(F.when((t >= lo) & (t <= hi), 1).otherwise(0).alias(name))
    flags.append(F.when(t > LATE_DRAGON_AFTER, 1).otherwise(0).alias(LATE_DRAGON_FLAG))
    return flags


def role_only(role: Column) -> list[Column]:
    """Role-specific challenge metrics; other roles and NULL values give 0."""
    out = []
    for spec, roles in ROLE_ONLY:
        for name, source in spec.items():
            out.append(F.when(role.isin(roles), F.coalesce(F.col(source), F.lit(0)))
                       .otherwise(F.lit(0)).alias(name))
    return out


def enrich(participants: DataFrame, tag_map: Column) -> DataFrame:
    """Add the enrichment columns to participant rows.

    `tag_map` maps the item id as text -> tag list (see lookups.lookup_map);
    unknown ids and the empty slot add no tags and do not count as completed
    items.
    """
    slots = F.array(*[F.col(s) for s in ITEM_SLOTS])
    known = F.filter(slots, lambda x: (x != EMPTY_SLOT)
                     & F.map_contains_key(tag_map, x.cast("string")))
    tags = F.flatten(F.transform(slots, lambda x: F.coalesce(
        F.try_element_at(tag_map, x.cast("string")), F.array().cast("array<string>"))))
    return participants.select(
        "*",
        *dragon_flags(F.col("challenges_earliest_dragon_takedown")),
        tags.alias("item_tags"),
        F.size(known).alias("items_completed"),
        spell_name(F.col("summoner1_id")).alias("summoner_spell_1"),
        spell_name(F.col("summoner2_id")).alias("summoner_spell_2"),
        *role_only(F.col("team_position")),
    )
