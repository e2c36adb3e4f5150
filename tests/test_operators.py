"""Operators on small hand-made rows: statuses, copies, enrichment, text and labels."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from matchlens.functions.text import normalise_name, snake_case_col, spelling_similarity
from matchlens.operators import enrich, ingest, labels, lookups, matchups, names
from matchlens.sources.match_schema import snake_case

T0 = dt.datetime(2025, 3, 21, 10, 0, 0)


def participant(pid, team, champ, pos, win, **extra):
    """A made-up participant record with the keys the jobs read."""
    p = {"participantId": pid, "teamId": team, "championName": champ, "championId": pid,
         "teamPosition": pos, "individualPosition": pos, "win": win, "kills": pid,
         "deaths": 1, "assists": 2, "puuid": f"p{pid}", "item0": 0, "item1": 1001,
         "item2": 9999, "item3": 0, "item4": 0, "item5": 0, "summoner1Id": 4,
         "summoner2Id": 99, "challenges": {"killParticipation": 0.5}}
    p.update(extra)
    return p


def doc(queue=420, version="15.6.1.2", parts=None):
    """A made-up match document."""
    parts = parts if parts is not None else [participant(1, 100, "A", "TOP", True),
                                             participant(6, 200, "B", "TOP", False)]
    teams = [{"teamId": 100, "win": True, "objectives": {"dragon": {"first": True, "kills": 2}}},
             {"teamId": 200, "win": False, "objectives": {"dragon": {"first": False, "kills": 0}}}]
    return json.dumps({"metadata": {"matchId": "x"},
                       "info": {"queueId": queue, "gameVersion": version, "gameCreation": 0,
                                "participants": parts, "teams": teams}})


def raw_rows(spark, rows):
    return spark.createDataFrame(
        rows, "match_id string, summoner_id string, puuid string, match_data string, "
              "batch_file string, ingested_at timestamp")


def test_snake_case_rule():
    assert snake_case("timeCCingOthers") == "time_c_cing_others"
    assert snake_case("12AssistStreakCount") == "12_assist_streak_count"
    assert snake_case("MagicResist") == "magic_resist"
    assert snake_case("riftHerald") == "rift_herald"


def test_snake_case_column_matches_python(spark):
    words = ["timeCCingOthers", "12AssistStreakCount", "HTTPError", "killParticipation", "abc"]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select(snake_case_col(F.col("w"))).collect()]
    assert got == [snake_case(w) for w in words]


def first_copies(classified):
    """The chosen copies of ranked solo matches, with all their columns."""
    rows = classified.withColumn("row_id", F.concat_ws("|", "match_id", "batch_file", "ingested_at"))
    return rows.join(ingest.first_copies(rows, [(420,)], "15.6"), "row_id")


def test_status_order_and_first_copy(spark):
    rows = [
        ("M1", "s", "u", None, "b1", T0),
        ("M2", "s", "u", "  {}  ", "b1", T0),
        ("M3", "s", "u", "Patch Error: Patch 15.5", "b1", T0),
        ("M4", "s", "u", '{"info": {"participants": [', "b1", T0),
        ("M5", "s", "u", doc(queue=440), "b1", T0),
        ("M6", "s", "u", doc(version="15.60.1"), "b1", T0),
        ("M7", "s", "u", doc(), "b2", T0 + dt.timedelta(hours=1)),
        ("M7", "s", "u", doc(), "b1", T0 + dt.timedelta(hours=1)),
        ("M7", "s", "u", doc(), "b0", T0 + dt.timedelta(hours=2)),
        # A later copy of M8 passes while the earlier one is another queue.
        ("M8", "s", "u", doc(queue=440), "b1", T0),
        ("M8", "s", "u", doc(), "b2", T0 + dt.timedelta(days=1)),
    ]
    classified = ingest.classify_raw(raw_rows(spark, rows))
    statuses = ingest.row_status(classified.select(
        "batch_file", "match_id", "ingested_at", "pre_status", "queue_id", "game_version"))
    got = sorted((r.match_id, r.batch_file, r.status) for r in statuses.collect())
    assert got == sorted([
        ("M1", "b1", "null"), ("M2", "b1", "short"), ("M3", "b1", "patch_error"),
        ("M4", "b1", "malformed"), ("M5", "b1", "wrong_queue"), ("M6", "b1", "wrong_patch"),
        ("M7", "b1", "accepted"), ("M7", "b2", "duplicate"), ("M7", "b0", "duplicate"),
        ("M8", "b1", "wrong_queue"), ("M8", "b2", "accepted")])
    first = first_copies(classified)
    chosen = sorted((r.match_id, r.batch_file) for r in first.collect())
    assert chosen == [("M7", "b1"), ("M8", "b2")]


def test_participants_keep_team_rows_and_blank_roles(spark):
    parts = [participant(1, 100, "A", "TOP", True), participant(2, 100, "C", "  ", True),
             participant(6, 300, "B", "TOP", False)]
    classified = ingest.classify_raw(raw_rows(spark, [("M", "s", "u", doc(parts=parts), "b", T0)]))
    docs = ingest.documents_table(first_copies(classified))
    p = ingest.participants_table(docs)
    assert p.count() == 3
    fact = ingest.merged_fact(p.filter(ingest.has_role(F.col("team_position"))))
    got = {r.champion_name: (r.has_team_row, r.team_dragon_kills) for r in fact.collect()}
    # Team 300 has no team record: the left join keeps the row with NULL team columns.
    assert got == {"A": (True, 2), "B": (False, None)}


def test_enrichment_windows_tags_and_spells(spark):
    lookup = spark.createDataFrame([(1001, ["armor", "health_pool"]), (0, [])],
                                   "item_id int, tags array<string>")
    tag_map = lookups.lookup_map(lookup, "item_id", "tags")
    rows = spark.createDataFrame(
        [(t, 1001, 9999, 4, 99, pos) for t, pos in
         [(None, "TOP"), (301.0, "JUNGLE"), (420.5, "UTILITY"), (421.0, "MIDDLE"), (901.0, "BOTTOM")]],
        "challenges_earliest_dragon_takedown double, item1 int, item2 int, summoner1_id int, "
        "summoner2_id int, team_position string")
    for c in ["item0", "item3", "item4", "item5"]:
        rows = rows.withColumn(c, F.lit(0))
    for c in ["challenges_jungler_kills_early_jungle", "challenges_kills_on_laners_early_jungle_as_jungler",
              "challenges_complete_support_quest_in_time",
              "challenges_kills_on_other_lanes_early_jungle_as_laner",
              "challenges_get_takedowns_in_all_lanes_early_jungle_as_laner"]:
        rows = rows.withColumn(c, F.lit(3))
    rows = rows.withColumn("challenges_more_enemy_jungle_than_opponent", F.lit(None).cast("double"))
    e = {r.team_position: r for r in enrich.enrich(rows, tag_map).collect()}
    assert e["TOP"].had_dragon_takedown == 0
    assert e["JUNGLE"].first_drag_takedown_min_5_to_7 == 1
    assert (e["UTILITY"].first_drag_takedown_min_5_to_7, e["UTILITY"].first_drag_takedown_min_7_to_11) == (0, 0)
    assert e["MIDDLE"].first_drag_takedown_min_7_to_11 == 1
    assert e["BOTTOM"].first_drag_takedown_min_15_plus == 1
    assert e["TOP"].item_tags == ["armor", "health_pool"] and e["TOP"].items_completed == 1
    assert (e["TOP"].summoner_spell_1, e["TOP"].summoner_spell_2) == ("flash", None)
    assert e["JUNGLE"].jungler_kills_early_jungle == 3 and e["TOP"].jungler_kills_early_jungle == 0
    assert e["JUNGLE"].more_enemy_jungle_cs_than_opponent_as_jungler == 0
    assert e["UTILITY"].complete_support_quest_in_time == 3
    assert e["TOP"].kills_on_other_lanes_early_as_laner == 3
    assert e["JUNGLE"].kills_on_other_lanes_early_as_laner == 0


def test_matchup_pairs_and_lane_opponents(spark):
    parts = [participant(1, 100, "A", "TOP", True), participant(2, 100, "A2", "TOP", True),
             participant(6, 200, "B", "TOP", False), participant(7, 200, "J", "JUNGLE", False),
             participant(3, 100, "K", "JUNGLE", True)]
    classified = ingest.classify_raw(raw_rows(spark, [("M", "s", "u", doc(parts=parts), "b", T0)]))
    docs = ingest.documents_table(first_copies(classified))
    pairs = sorted((r.team_position, r.champion_name, r.opp_champion_name)
                   for r in matchups.lane_pairs(docs).collect())
    assert pairs == sorted([("TOP", "A", "B"), ("TOP", "A2", "B"), ("TOP", "B", "A"),
                            ("TOP", "B", "A2"), ("JUNGLE", "J", "K"), ("JUNGLE", "K", "J")])
    opp = {r.champion_name: r.opp_champion_name for r in matchups.lane_opponents(docs).collect()}
    assert opp == {"A": matchups.OPPONENT_ERROR, "A2": matchups.OPPONENT_ERROR,
                   "B": matchups.OPPONENT_ERROR, "J": "K", "K": "J"}


def test_parse_label_lines_skips_broken_lines(spark):
    # Made-up model answers: fences, prose, a truncated object, a numeric id.
    text = "\n".join([
        "```json",
        json.dumps({"id": "Aar__TOP", "description": "first", "tags": ["a"]}),
        "Here are the labels:",
        '{"id": "Osa__TOP", "description": "cut", "tags": ["x"',
        json.dumps({"id": 5, "description": "numeric id", "tags": []}),
        json.dumps({"id": "Aar__TOP", "description": "second",
                    "tags": ["a", 1, "b", "c", "d", "e", "f", "g", "h"]}),
        json.dumps({"id": "Zed__TOP", "tags": "not a list"}),
        "",
    ])
    r = spark.createDataFrame([(1, 1, "entity", "TOP", None, 10, text, T0)],
                              "response_id long, batch_no long, kind string, role string, "
                              "candidate string, prompt_tokens int, response_text string, "
                              "received_at timestamp")
    got = {x.id: x for x in labels.latest_labels(labels.parse_lines(r)).collect()}
    assert set(got) == {"Aar__TOP", "Zed__TOP"}
    assert got["Aar__TOP"].description == "second"
    assert got["Aar__TOP"].tags == ["a", "b", "c", "d", "e", "f", "g"]
    assert got["Aar__TOP"].champion_key == "Aar"
    assert (got["Zed__TOP"].description, got["Zed__TOP"].tags) == ("", [])


def test_parse_scores(spark):
    answers = [" 7.5", "Score: 6", "n/a", "", "\n-3\n", "9/10", "+4", "1e3"]
    r = spark.createDataFrame([(i, 1, "score", "TOP", f"c{i}", 1, a, T0)
                               for i, a in enumerate(answers)],
                              "response_id long, batch_no long, kind string, role string, "
                              "candidate string, prompt_tokens int, response_text string, "
                              "received_at timestamp")
    got = {x.response_id: (x.score, x.rank) for x in labels.parse_scores(r).collect()}
    assert [got[i][0] for i in range(len(answers))] == [7.5, 0, 0, 0, -3, 0, 4, 0]
    assert got[0][1] == 1 and got[6][1] == 2


def test_budget_batches_stop_at_first_overflow(spark):
    items = [("TOP", "entity", f"e{i:02d}", "{}", 4000) for i in range(30)]
    items += [("JUNGLE", "cluster", "1", "{}", 10)]
    df = spark.createDataFrame(items, "team_position string, kind string, item_id string, "
                                      "payload string, tokens int")
    b = {r.item_id: r for r in labels.budget_batches(df).collect()}
    assert b["e00"].batch_no == 1 and b["e12"].batch_no == 2 and b["e29"].batch_no == 3
    assert b["1"].batch_no == 4
    assert b["e00"].batch_tokens == 12 * 4000 + 1500
    assert b["e12"].running_tokens == 99000 and b["e12"].kept
    assert not b["e29"].kept and not b["1"].kept


def test_alias_map_compacts_display_names(spark):
    cat = spark.createDataFrame([(1, "DrVelk", "Dr. Velk"), (2, "KhaZul", "Kha'zul"),
                                 (3, "Nunu", "Nunu & Willump"), (4, "Eloa", "Éloá")],
                                "champion_id int, champion_key string, display_name string")
    got = {r.champion_id: (r.compact_name, r.key_matches) for r in names.alias_map(cat).collect()}
    assert got == {1: ("DrVelk", True), 2: ("KhaZul", True), 3: ("NunuWillump", False),
                   4: ("Eloa", True)}


def test_name_resolution_order(spark):
    cat = spark.createDataFrame([("Ahri", "Ahri"), ("Akali", "Akali"), ("Akshan", "Akshan"),
                                 ("MissFortune", "Miss Fortune")],
                                "champion_key string, display_name string")
    cands = spark.createDataFrame([("  AHRI ",), ("miss",), ("ak",), ("Akali3",), ("zzz",)],
                                  "candidate string")
    got = {r.candidate: (r.champion_key, r.match_type, r.similarity)
           for r in names.resolve_names(cands, cat).collect()}
    assert got["  AHRI "] == ("Ahri", "exact", 100.0)
    assert got["miss"] == ("MissFortune", "prefix", 100.0)
    assert got["Akali3"][0:2] == ("Akali", "fuzzy")
    assert abs(got["Akali3"][2] - 100 * (1 - 1 / 6)) < 1e-9
    assert got["ak"][1] == "none" and got["ak"][0] is None
    assert got["zzz"][1] == "none"


def test_spelling_similarity_counts_code_points(spark):
    row = spark.range(1).select(spelling_similarity(F.lit("日本"), F.lit("日")).alias("s"),
                                normalise_name(F.lit("  Miss\t Fortune ")).alias("n")).first()
    assert row.s == 50.0 and row.n == "miss fortune"


def test_column_helpers(spark):
    from matchlens.operators import columns
    df = spark.createDataFrame([("TOP", "Aar", 5, "5000.0", None), ("TOP", "Sir", 3, "2500", 2.0),
                                ("MID", "You", 1, "x", 4.0)],
                               "teamPosition string, championName string, games int, "
                               "winrate string, v double")
    out, mapping = columns.normalize_schema(df, ["role", "champion", "win_rate", "cluster_id"])
    assert mapping == {"role": "teamPosition", "champion": "championName",
                       "win_rate": "winrate", "cluster_id": None}
    assert {"role", "champion", "win_rate"} <= set(out.columns)
    with pytest.raises(ValueError, match="cluster_id, user_id"):
        columns.require_columns(out, ["role", "cluster_id", "user_id"], "recommend")
    rates = {r.champion: r.win_rate for r in columns.normalize_rate(out, "win_rate").collect()}
    assert rates == {"Aar": 50.0, "Sir": 25.0, "You": None}
    filled = {r.champion: r.v for r in columns.impute_mean(out, ["v"], ["role"]).collect()}
    assert filled == {"Aar": 2.0, "Sir": 2.0, "You": 4.0}
    row = spark.range(1).select(
        columns.format_feature_name(F.lit("avg_gold_per_minute")).alias("a"),
        columns.format_feature_name(F.lit("pct_first_blood")).alias("b"),
        columns.team_from_participant(F.lit(6)).alias("t")).first()
    assert (row.a, row.b, row.t) == ("Gold Per Minute", "% First Blood", 200)


def test_documents_are_parsed_once(spark):
    rows = ingest.classify_raw(raw_rows(spark, [("M", "s", "u", doc(), "b", T0)])).drop("match_data")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_length_of_a_text_is_told_without_trimming_it(spark):
    # Made-up texts of 10 and 11 characters between white space, and one with a long gap.
    texts = ["\n 0123456789\t ", "\n 01234 67890\t ", " ", "", "[" + " " * 100_000 + "]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    status = ingest.structural_status(F.col("text"), ingest.parse_match(F.col("text")))
    found = rows.select("n", status.alias("s"))
    assert [r.s for r in found.orderBy("n").collect()] == ["short", "malformed", "short", "short", "malformed"]
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_patterns_search_a_whole_document_only_where_its_start_or_a_word_leaves_it_open(spark):
    # Made-up texts; most have a long blank start or end.
    blank = " \n" * 200
    texts = {blank + "01234 67890" + blank: "malformed", blank + "0123456789" + blank: "short", "0" + blank + "1": "malformed",
             blank: "short", blank + "Patch Error: Patch 15.5": "patch_error", blank + "Patch Error: Patch x": "malformed"}
    status = ingest.structural_status(F.col("text"), ingest.parse_match(F.col("text")))
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", status.alias("status"))
    assert {r.text: r.status for r in found.collect()} == texts
    assert "Contains(text" in found._jdf.queryExecution().optimizedPlan().toString()
