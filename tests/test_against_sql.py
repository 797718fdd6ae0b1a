"""Every job and report with reference SQL gives the same rows as the SQL, on the small and the odd tables."""

import pytest

from gamepulse.plans import jobs, jobs_sql, players, players_sql, reports, reports_sql, titles, titles_sql
from tests.compare import assert_same

CASES = [
    (jobs.replay_presence_messages, jobs_sql.REPLAYED_PRESENCE_SQL),
    (jobs.decode_presence, jobs_sql.DECODED_PRESENCE_SQL),
    (jobs.presence_quarantine, jobs_sql.QUARANTINED_PRESENCE_SQL),
    (jobs.decode_achievements, jobs_sql.DECODED_ACHIEVEMENTS_SQL),
    (jobs.achievement_quarantine, jobs_sql.QUARANTINED_ACHIEVEMENTS_SQL),
    (jobs.load_friend_list, jobs_sql.FRIEND_LIST_SQL),
    (jobs.latest_user_profiles, jobs_sql.LATEST_PROFILES_SQL),
    (jobs.enrich_presence_job, jobs_sql.ENRICHED_PRESENCE_SQL),
    (jobs.enrich_presence_isolated, jobs_sql.ENRICHED_ISOLATED_SQL),
    (jobs.stale_presence, jobs_sql.STALE_PRESENCE_SQL),
    (jobs.split_presence_job, jobs_sql.SPLIT_PRESENCE_SQL),
    (jobs.titled_game_presence, jobs_sql.TITLED_GAME_PRESENCE_SQL),
    (jobs.play_sessions_job, jobs_sql.PLAY_SESSIONS_SQL),
    (jobs.all_closed_sessions, jobs_sql.ALL_CLOSED_SESSIONS_SQL),
    (jobs.implausible_sessions, jobs_sql.IMPLAUSIBLE_SESSIONS_SQL),
    (jobs.open_sessions_at_end, jobs_sql.OPEN_SESSIONS_SQL),
    (jobs.games_played_job, jobs_sql.GAMES_PLAYED_SQL),
    (jobs.games_played_strict, jobs_sql.GAMES_PLAYED_STRICT_SQL),
    (jobs.game_library, jobs_sql.GAME_LIBRARY_SQL),
    (jobs.games_played_history, jobs_sql.GAMES_PLAYED_HISTORY_SQL),
    (jobs.known_achievements_job, jobs_sql.KNOWN_ACHIEVEMENTS_SQL),
    (jobs.weekly_gamerscore_job, jobs_sql.WEEKLY_GAMERSCORE_SQL),
    (jobs.late_achievements, jobs_sql.LATE_ACHIEVEMENTS_SQL),
    (jobs.weekly_score_all_rows, jobs_sql.WEEKLY_SCORE_ALL_ROWS_SQL),
    (jobs.weekly_score_history, jobs_sql.WEEKLY_SCORE_HISTORY_SQL),
    (jobs.longest_session_job, jobs_sql.LONGEST_SESSIONS_SQL),
    (jobs.longest_session_history, jobs_sql.LONGEST_SESSION_HISTORY_SQL),
    (jobs.sessions_isolated_unknown, jobs_sql.SESSIONS_ISOLATED_SQL),
    (reports.encode_game_counts, jobs_sql.GAME_COUNTS_HEX_SQL),
    (reports.playtime_per_title_daily, reports_sql.PLAYTIME_PER_TITLE_DAILY_SQL),
    (reports.weekly_playtime_per_player, reports_sql.WEEKLY_PLAYTIME_PER_PLAYER_SQL),
    (reports.session_length_histogram, reports_sql.SESSION_LENGTH_HISTOGRAM_SQL),
    (reports.title_switches, reports_sql.TITLE_SWITCHES_SQL),
    (reports.peak_concurrent_sessions, reports_sql.PEAK_CONCURRENT_SESSIONS_SQL),
    (reports.play_streaks, reports_sql.PLAY_STREAKS_SQL),
    (reports.achievements_during_sessions, reports_sql.ACHIEVEMENTS_DURING_SESSIONS_SQL),
    (reports.daily_active_players, reports_sql.DAILY_ACTIVE_PLAYERS_SQL),
    (reports.top_titles_by_players, reports_sql.TOP_TITLES_BY_PLAYERS_SQL),
    (reports.player_activity_mix, reports_sql.PLAYER_ACTIVITY_MIX_SQL),
    (reports.new_title_adoption_daily, reports_sql.NEW_TITLE_ADOPTION_DAILY_SQL),
    (reports.inactive_players, reports_sql.INACTIVE_PLAYERS_SQL),
    (reports.weekly_retention, reports_sql.WEEKLY_RETENTION_SQL),
    (reports.unknown_key_share, reports_sql.UNKNOWN_KEY_SHARE_SQL),
    (reports.player_summary, reports_sql.PLAYER_SUMMARY_SQL),
    (reports.hot_key_profile, reports_sql.HOT_KEY_PROFILE_SQL),
    (reports.title_type_catalog, reports_sql.TITLE_TYPE_CATALOG_SQL),
    (reports.title_name_variants, reports_sql.TITLE_NAME_VARIANTS_SQL),
    (reports.unknown_presence_users, reports_sql.UNKNOWN_PRESENCE_USERS_SQL),
    (reports.presence_quality_by_partition, reports_sql.PRESENCE_QUALITY_BY_PARTITION_SQL),
    (reports.ingest_delay_by_hour, reports_sql.INGEST_DELAY_BY_HOUR_SQL),
    (reports.repeated_presence_payloads, reports_sql.REPEATED_PRESENCE_PAYLOADS_SQL),
    (reports.gamertag_renames, reports_sql.GAMERTAG_RENAMES_SQL),
    (reports.all_time_gamerscore, reports_sql.ALL_TIME_GAMERSCORE_SQL),
    (reports.player_rarity_profile, reports_sql.PLAYER_RARITY_PROFILE_SQL),
    (reports.weekly_title_achievements, reports_sql.WEEKLY_TITLE_ACHIEVEMENTS_SQL),
    (reports.weekly_league_table, reports_sql.WEEKLY_LEAGUE_TABLE_SQL),
    (reports.league_position_changes, reports_sql.LEAGUE_POSITION_CHANGES_SQL),
    (reports.unknown_achievement_tags, reports_sql.UNKNOWN_ACHIEVEMENT_TAGS_SQL),
    (players.player_feed, players_sql.PLAYER_FEED_SQL),
    (players.profile_history, players_sql.PROFILE_HISTORY_SQL),
    (players.score_across_renames, players_sql.SCORE_ACROSS_RENAMES_SQL),
    (players.last_seven_days_league, players_sql.LAST_SEVEN_DAYS_LEAGUE_SQL),
    (titles.similar_titles, titles_sql.SIMILAR_TITLES_SQL),
    (titles.title_cohort_retention, titles_sql.TITLE_COHORT_RETENTION_SQL),
    (titles.hourly_play_load, titles_sql.HOURLY_PLAY_LOAD_SQL),
    (titles.title_scorecard, titles_sql.TITLE_SCORECARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    base = f"{data_dir}/{folder}"
    assert_same(query(spark, base), base, sql, query.__name__)


CHUNKED = [
    (jobs.enrich_presence_job, jobs_sql.ENRICHED_PRESENCE_SQL),
    (jobs.stale_presence, jobs_sql.STALE_PRESENCE_SQL),
    (jobs.all_closed_sessions, jobs_sql.ALL_CLOSED_SESSIONS_SQL),
    (jobs.open_sessions_at_end, jobs_sql.OPEN_SESSIONS_SQL),
    (jobs.games_played_history, jobs_sql.GAMES_PLAYED_HISTORY_SQL),
    (jobs.longest_session_history, jobs_sql.LONGEST_SESSION_HISTORY_SQL),
]


@pytest.mark.parametrize("seconds", ["0", "60"])
@pytest.mark.parametrize("query,sql", CHUNKED, ids=[fn.__name__ for fn, _ in CHUNKED])
def test_scan_chunk_setting_keeps_results(spark, data_dir, seconds, query, sql):
    base = f"{data_dir}/odd"
    spark.conf.set("gamepulse.orderedScan.chunkSeconds", seconds)
    try:
        assert_same(query(spark, base), base, sql, query.__name__)
    finally:
        spark.conf.unset("gamepulse.orderedScan.chunkSeconds")
