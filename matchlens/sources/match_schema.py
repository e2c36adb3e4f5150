"""Declared schema of a raw match document and its snake_case twin.

Match documents arrive as JSON text with camelCase keys. They are parsed once
with an explicit schema (no sampling-based inference, so rare keys are never
missed) and renamed to snake_case by casting to an identically shaped struct,
which Spark resolves positionally and keeps inside arrays.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STR = T.StringType()
_BOOL = T.BooleanType()

# Participant keys of a match document, in the order the collector delivers
# them, with their JSON value types.
PARTICIPANT_FIELDS: list[tuple[str, T.DataType]] = [
    ("allInPings", _INT),
    ("assists", _INT),
    ("baronKills", _INT),
    ("champExperience", _INT),
    ("champLevel", _INT),
    ("championId", _INT),
    ("championName", _STR),
    ("consumablesPurchased", _INT),
    ("damageDealtToBuildings", _LONG),
    ("damageDealtToObjectives", _LONG),
    ("damageSelfMitigated", _LONG),
    ("deaths", _INT),
    ("detectorWardsPlaced", _INT),
    ("doubleKills", _INT),
    ("dragonKills", _INT),
    ("firstBloodAssist", _BOOL),
    ("firstBloodKill", _BOOL),
    ("firstTowerAssist", _BOOL),
    ("firstTowerKill", _BOOL),
    ("gameEndedInEarlySurrender", _BOOL),
    ("gameEndedInSurrender", _BOOL),
    ("goldEarned", _INT),
    ("goldSpent", _INT),
    ("individualPosition", _STR),
    ("inhibitorKills", _INT),
    ("item0", _INT),
    ("item1", _INT),
    ("item2", _INT),
    ("item3", _INT),
    ("item4", _INT),
    ("item5", _INT),
    ("item6", _INT),
    ("killingSprees", _INT),
    ("kills", _INT),
    ("lane", _STR),
    ("largestCriticalStrike", _INT),
    ("largestKillingSpree", _INT),
    ("largestMultiKill", _INT),
    ("longestTimeSpentLiving", _INT),
    ("magicDamageDealtToChampions", _LONG),
    ("neutralMinionsKilled", _INT),
    ("participantId", _INT),
    ("pentaKills", _INT),
    ("physicalDamageDealtToChampions", _LONG),
    ("puuid", _STR),
    ("quadraKills", _INT),
    ("handleName", _STR),
    ("handleTag", _STR),
    ("role", _STR),
    ("spell1Casts", _INT),
    ("spell2Casts", _INT),
    ("spell3Casts", _INT),
    ("spell4Casts", _INT),
    ("summoner1Casts", _INT),
    ("summoner1Id", _INT),
    ("summoner2Casts", _INT),
    ("summoner2Id", _INT),
    ("teamEarlySurrendered", _BOOL),
    ("teamId", _INT),
    ("teamPosition", _STR),
    ("timeCCingOthers", _INT),
    ("timePlayed", _INT),
    ("totalDamageDealt", _LONG),
    ("totalDamageDealtToChampions", _LONG),
    ("totalDamageShieldedOnTeammates", _LONG),
    ("totalDamageTaken", _LONG),
    ("totalHeal", _LONG),
    ("totalHealsOnTeammates", _LONG),
    ("totalMinionsKilled", _INT),
    ("totalTimeCCDealt", _INT),
    ("totalTimeSpentDead", _INT),
    ("tripleKills", _INT),
    ("trueDamageDealtToChampions", _LONG),
    ("turretKills", _INT),
    ("visionScore", _INT),
    ("visionWardsBoughtInGame", _INT),
    ("wardsKilled", _INT),
    ("wardsPlaced", _INT),
    ("win", _BOOL),
]

# Optional numeric keys of a participant's `challenges` object with their JSON
# value types; keys absent from a document parse as NULL.
CHALLENGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("abilityUses", _INT),
    ("soloKills", _INT),
    ("skillshotsHit", _INT),
    ("skillshotsDodged", _INT),
    ("turretPlatesTaken", _INT),
    ("laneMinionsFirst10Minutes", _INT),
    ("jungleCsBefore10Minutes", _INT),
    ("wardTakedowns", _INT),
    ("stealthWardsPlaced", _INT),
    ("enemyChampionImmobilizations", _INT),
    ("multikills", _INT),
    ("takedowns", _INT),
    ("outnumberedKills", _INT),
    ("killsNearEnemyTurret", _INT),
    ("saveAllyFromDeath", _INT),
    ("buffsStolen", _INT),
    ("scuttleCrabKills", _INT),
    ("dragonTakedowns", _INT),
    ("baronTakedowns", _INT),
    ("riftHeraldTakedowns", _INT),
    ("12AssistStreakCount", _INT),
    ("deathsByEnemyChamps", _INT),
    ("legendaryCount", _INT),
    ("teamElderDragonKills", _INT),
    ("damagePerMinute", _DOUBLE),
    ("goldPerMinute", _DOUBLE),
    ("visionScorePerMinute", _DOUBLE),
    ("effectiveHealAndShielding", _DOUBLE),
    ("controlWardTimeCoverageInRiverOrEnemyHalf", _DOUBLE),
    ("gameLength", _DOUBLE),
    ("damageTakenOnTeamPercentage", _DOUBLE),
    ("visionScoreAdvantageLaneOpponent", _DOUBLE),
    ("maxCsAdvantageOnLaneOpponent", _DOUBLE),
    ("maxLevelLeadLaneOpponent", _DOUBLE),
    ("firstTurretKilledTime", _DOUBLE),
    ("earliestBaron", _DOUBLE),
    ("shortestTimeToAceFromFirstTakedown", _DOUBLE),
    ("perfectGame", _INT),
    ("playedChampSelectPosition", _INT),
    ("laningPhaseGoldExpAdvantage", _INT),
    ("earlyLaningPhaseGoldExpAdvantage", _INT),
    ("takedownOnFirstTurret", _INT),
    ("firstTurretKilled", _INT),
    ("hadOpenNexus", _INT),
    ("dancedWithRiftHerald", _INT),
    ("perfectDragonSoulsTaken", _INT),
    ("killParticipation", _DOUBLE),
    ("teamDamagePercentage", _DOUBLE),
    ("fastestLegendary", _DOUBLE),
    ("killsOnOtherLanesEarlyJungleAsLaner", _INT),
    ("getTakedownsInAllLanesEarlyJungleAsLaner", _INT),
    ("kda", _DOUBLE),
    ("earliestDragonTakedown", _DOUBLE),
    ("completeSupportQuestInTime", _INT),
    ("junglerKillsEarlyJungle", _INT),
    ("killsOnLanersEarlyJungleAsJungler", _INT),
    ("moreEnemyJungleThanOpponent", _DOUBLE),
    ("fasterSupportQuestCompletion", _INT),
    ("highestChampionDamage", _INT),
    ("highestCrowdControlScore", _INT),
    ("mejaisFullStackInTime", _INT),
]

# Keys that many patches leave out of all documents. They are parsed, but missing-value reports pass them over.
OCCASIONAL_CHALLENGE_FIELDS = [("highestWardKills", _INT)]

PERKS_TYPE = T.StructType([
    T.StructField("statPerks", T.StructType([
        T.StructField("defense", _INT),
        T.StructField("flex", _INT),
        T.StructField("offense", _INT),
    ])),
    T.StructField("styles", T.ArrayType(T.StructType([
        T.StructField("description", _STR),
        T.StructField("selections", T.ArrayType(T.StructType([
            T.StructField("perk", _INT),
            T.StructField("var1", _INT),
            T.StructField("var2", _INT),
            T.StructField("var3", _INT),
        ]))),
        T.StructField("style", _INT),
    ]))),
])

CHALLENGES_TYPE = T.StructType([T.StructField(n, t) for n, t in CHALLENGE_FIELDS + OCCASIONAL_CHALLENGE_FIELDS])

PARTICIPANT_TYPE = T.StructType(
    [T.StructField(n, t) for n, t in PARTICIPANT_FIELDS]
    + [T.StructField("perks", PERKS_TYPE), T.StructField("challenges", CHALLENGES_TYPE)]
)

# Team objectives in document order; each is {first: bool, kills: int}.
OBJECTIVES = ["baron", "champion", "dragon", "horde", "inhibitor", "riftHerald", "tower"]

_OBJECTIVE_TYPE = T.StructType([T.StructField("first", _BOOL), T.StructField("kills", _INT)])

TEAM_TYPE = T.StructType([
    T.StructField("bans", T.ArrayType(T.StructType([
        T.StructField("championId", _INT),
        T.StructField("pickTurn", _INT),
    ]))),
    T.StructField("objectives", T.StructType([T.StructField(o, _OBJECTIVE_TYPE) for o in OBJECTIVES])),
    T.StructField("teamId", _INT),
    T.StructField("win", _BOOL),
])

MATCH_SCHEMA = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("dataVersion", _STR),
        T.StructField("matchId", _STR),
        T.StructField("participants", T.ArrayType(_STR)),
    ])),
    T.StructField("info", T.StructType([
        T.StructField("endOfGameResult", _STR),
        T.StructField("gameCreation", _LONG),
        T.StructField("gameDuration", _LONG),
        T.StructField("gameEndTimestamp", _LONG),
        T.StructField("gameId", _LONG),
        T.StructField("gameMode", _STR),
        T.StructField("gameType", _STR),
        T.StructField("gameVersion", _STR),
        T.StructField("mapId", _INT),
        T.StructField("platformId", _STR),
        T.StructField("queueId", _INT),
        T.StructField("tournamentCode", _STR),
        T.StructField("participants", T.ArrayType(PARTICIPANT_TYPE)),
        T.StructField("teams", T.ArrayType(TEAM_TYPE)),
    ])),
])

_FIRST = re.compile(r"(.)([A-Z][a-z]+)")
_SECOND = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """camelCase to snake_case: `timeCCingOthers` -> `time_c_cing_others`.

    An underscore goes before an upper-case letter that starts a lower-case
    run, and between a lower-case letter or digit and an upper-case letter;
    the result is lower-cased.
    """
    return _SECOND.sub(r"\1_\2", _FIRST.sub(r"\1_\2", name)).lower()


def snake_type(dt: T.DataType) -> T.DataType:
    """The same type with every struct field name at any depth in snake_case."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(snake_case(f.name), snake_type(f.dataType), f.nullable)
                             for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(snake_type(dt.elementType), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, snake_type(dt.valueType), dt.valueContainsNull)
    return dt


def narrowed(dt: T.DataType, names: Collection[str]) -> T.DataType:
    """The same type with only those struct fields, at any depth, that `names` lists."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, narrowed(f.dataType, names), f.nullable) for f in dt.fields if f.name in names])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(narrowed(dt.elementType, names), dt.containsNull)
    return dt


SNAKE_PARTICIPANT_TYPE = snake_type(PARTICIPANT_TYPE)
SNAKE_TEAM_TYPE = snake_type(TEAM_TYPE)
SNAKE_OBJECTIVES = [snake_case(o) for o in OBJECTIVES]
PARTICIPANT_COLUMNS = [snake_case(n) for n, _ in PARTICIPANT_FIELDS]
CHALLENGE_COLUMNS = [snake_case(n) for n, _ in CHALLENGE_FIELDS]
OCCASIONAL_CHALLENGE_COLUMNS = [snake_case(n) for n, _ in OCCASIONAL_CHALLENGE_FIELDS]
