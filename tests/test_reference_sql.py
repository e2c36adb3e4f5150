"""Each job against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from matchlens.plans import (
    aggregation_jobs as A,
    collection_jobs as C,
    feature_jobs as FJ,
    ingest_jobs as I,
    label_jobs as L,
    meta_jobs as M,
    player_jobs as P,
    quality_jobs as Q,
    report_jobs as R,
)
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    ("match_ingest", I.match_ingest, I.MATCH_INGEST_SQL, ["match_id", "participant_id"]),
    ("match_teams", I.match_teams, I.MATCH_TEAMS_SQL, ["match_id", "team_id"]),
    ("raw_row_triage", I.raw_row_triage, I.RAW_ROW_TRIAGE_SQL, ["batch_file", "status"]),
    ("champion_role_aggregation", A.champion_role_aggregation, A.CHAMPION_ROLE_AGGREGATION_SQL,
     ["champion_id", "champion_name", "team_position"]),
    ("champion_role_player_aggregation", A.champion_role_player_aggregation,
     A.CHAMPION_ROLE_PLAYER_AGGREGATION_SQL,
     ["puuid", "champion_id", "champion_name", "team_position"]),
    ("min_play_rate_filter", A.min_play_rate_filter, A.MIN_PLAY_RATE_FILTER_SQL,
     ["champion_name", "team_position"]),
    ("position_modes", A.position_modes, A.POSITION_MODES_SQL, ["champion_name", "team_position"]),
    ("champion_role_game_volume", A.champion_role_game_volume, A.CHAMPION_ROLE_GAME_VOLUME_SQL,
     ["day", "champion_name", "team_position"]),
    ("item_tag_lookup", A.item_tag_lookup, A.ITEM_TAG_LOOKUP_SQL, ["item_id"]),
    ("tag_universe", A.tag_universe, A.TAG_UNIVERSE_SQL, ["tag"]),
    ("collection_resume_worklist", C.collection_resume_worklist, C.COLLECTION_RESUME_WORKLIST_SQL,
     ["match_id"]),
    ("latest_matches_per_player", C.latest_matches_per_player, C.LATEST_MATCHES_PER_PLAYER_SQL,
     ["puuid", "rank"]),
    ("summoner_id_union", C.summoner_id_union, C.SUMMONER_ID_UNION_SQL, ["summoner_id"]),
    ("unresolved_summoners", C.unresolved_summoners, C.UNRESOLVED_SUMMONERS_SQL, ["summoner_id"]),
    ("failure_summary", C.failure_summary, C.FAILURE_SUMMARY_SQL, ["req_type", "error_msg"]),
    ("batch_file_rollover", C.batch_file_rollover, C.BATCH_FILE_ROLLOVER_SQL, ["match_id"]),
    ("match_cardinality_check", Q.match_cardinality_check, Q.MATCH_CARDINALITY_CHECK_SQL,
     ["match_id"]),
    ("match_quality_summary", Q.match_quality_summary, Q.MATCH_QUALITY_SUMMARY_SQL,
     ["accepted_matches"]),
    ("most_active_player_role", P.most_active_player_role, P.MOST_ACTIVE_PLAYER_ROLE_SQL,
     ["puuid"]),
    ("player_top_champions", P.player_top_champions, P.PLAYER_TOP_CHAMPIONS_SQL,
     ["puuid", "team_position", "rank"]),
    ("player_vs_global_delta", P.player_vs_global_delta, P.PLAYER_VS_GLOBAL_DELTA_SQL,
     ["puuid", "champion_name", "team_position"]),
    ("matchup_stats", P.matchup_stats, P.MATCHUP_STATS_SQL,
     ["team_position", "champion_name", "opp_champion_name"]),
    ("counter_stats_job", P.counter_stats_job, P.COUNTER_STATS_JOB_SQL,
     ["name_role", "opp_champion_name"]),
    ("parse_scores", L.parse_scores, L.PARSE_SCORES_SQL, ["response_id"]),
    ("participant_enrichment", A.participant_enrichment, A.PARTICIPANT_ENRICHMENT_SQL,
     ["match_id", "participant_id"]),
    ("summoner_spell_usage", A.summoner_spell_usage, A.SUMMONER_SPELL_USAGE_SQL,
     ["champion_name", "team_position"]),
    ("dragon_timing_share", A.dragon_timing_share, A.DRAGON_TIMING_SHARE_SQL,
     ["champion_name", "team_position"]),
    ("item_tag_share", A.item_tag_share, A.ITEM_TAG_SHARE_SQL,
     ["champion_name", "team_position", "tag"]),
    ("first_event_holder_check", Q.first_event_holder_check, Q.FIRST_EVENT_HOLDER_CHECK_SQL,
     ["match_id", "flag"]),
    ("co_play_recommendation", P.co_play_recommendation, P.CO_PLAY_RECOMMENDATION_SQL,
     ["team_position", "champion_name", "rank"]),
    ("representative_champion", P.representative_champion, P.REPRESENTATIVE_CHAMPION_SQL,
     ["puuid", "team_position", "champion_name"]),
    ("feature_variance_topk", FJ.feature_variance_topk, FJ.FEATURE_VARIANCE_TOPK_SQL,
     ["team_position", "rank"]),
    ("role_feature_matrix", FJ.role_feature_matrix, FJ.ROLE_FEATURE_MATRIX_SQL,
     ["team_position", "champion_name", "feature"]),
    ("similar_champions", FJ.similar_champions, FJ.SIMILAR_CHAMPIONS_SQL,
     ["team_position", "champion_name", "rank"]),
    ("recommend_all_players", P.recommend_all_players, P.RECOMMEND_ALL_PLAYERS_SQL,
     ["puuid", "team_position", "rank"]),
    ("null_report", Q.null_report, Q.NULL_REPORT_SQL, ["column_name"]),
    ("single_player_profile", P.single_player_profile, P.SINGLE_PLAYER_PROFILE_SQL,
     ["champion_name"]),
    ("player_queue_eligibility", P.player_queue_eligibility, P.PLAYER_QUEUE_ELIGIBILITY_SQL,
     ["queue_type", "champion_name"]),
    ("champion_alias_map", L.champion_alias_map, L.CHAMPION_ALIAS_MAP_SQL, ["champion_id"]),
    ("parse_label_lines", L.parse_label_lines, L.PARSE_LABEL_LINES_SQL, ["kind", "role", "id"]),
    ("champion_ban_rates", A.champion_ban_rates, A.CHAMPION_BAN_RATES_SQL, ["champion_id"]),
    ("game_leader_shares", M.game_leader_shares, M.GAME_LEADER_SHARES_SQL, ["champion_id", "champion_name", "team_position"]),
    ("duo_synergy_stats", M.duo_synergy_stats, M.DUO_SYNERGY_SQL, ["position_a", "champion_a", "position_b", "champion_b"]),
    ("champion_build_guide", M.champion_build_guide, M.CHAMPION_BUILD_GUIDE_SQL,
     ["champion_name", "team_position", "component", "option"]),
    ("ladder_tier_meta", M.ladder_tier_meta, M.LADDER_TIER_META_SQL, ["tier", "champion_name", "team_position"]),
    ("pool_counter_picks", R.pool_counter_picks, R.POOL_COUNTER_PICKS_SQL,
     ["puuid", "team_position", "opp_champion_name", "rank"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql, keys):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql), keys, tol=1e-9)
