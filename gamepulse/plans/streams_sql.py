"""Reference SQL (DuckDB) for streams that no batch job equals."""

from gamepulse.plans.jobs_sql import BASE_CTES

REFRESHED_FRIENDS_SQL = BASE_CTES + """,
in_force AS (
  SELECT k.kafka_partition, k.kafka_offset, f.gamertag, f.real_name, f.profile_pic_url,
    row_number() OVER (PARTITION BY k.kafka_partition, k.kafka_offset
                       ORDER BY f.fetched_at DESC, f.page_id DESC, f.position DESC) AS rn
  FROM kept k LEFT JOIN friends f ON f.userid = k.userid AND f.fetched_at <= k.record_ts)
SELECT 'presence' AS source, kafka_partition, kafka_offset, coalesce(gamertag, 'unknown') AS key, real_name, profile_pic_url
FROM in_force WHERE rn = 1
UNION ALL
SELECT 'achievement', kafka_partition, kafka_offset, gamertag, NULL, NULL FROM achievements a
WHERE EXISTS (SELECT 1 FROM friends f WHERE f.gamertag = a.gamertag AND f.fetched_at <= a.record_ts)"""

BACKFILL_PHASES_SQL = BASE_CTES + """,
handover AS (SELECT date_trunc('day', max(record_ts)) AS handover_ts FROM plog),
phases AS (SELECT unnest(['history', 'live']) AS phase),
written AS (
  SELECT 'enriched' AS dataset, record_ts AS written_ts FROM enriched
  UNION ALL SELECT lower(title_type) || '_presence', record_ts FROM split
  UNION ALL SELECT 'sessions', close_record_ts FROM sessions),
games AS (
  SELECT key, count(DISTINCT coalesce(titleid, '')) AS after,
    count(DISTINCT coalesce(titleid, '')) FILTER (record_ts < handover_ts) AS before
  FROM split, handover WHERE title_type = 'GAME' GROUP BY key),
ranked AS (
  SELECT key, close_record_ts < handover_ts AS past, row_number() OVER (
    PARTITION BY key ORDER BY duration_s DESC, close_record_ts, close_partition, close_offset) AS rn
  FROM sessions, handover),
longest AS (
  SELECT key, bool_or(past) AS before, bool_or(rn = 1 AND NOT past) AS changed FROM ranked GROUP BY key),
sizes AS (
  SELECT CASE WHEN written_ts < handover_ts THEN 'history' ELSE 'live' END AS phase, dataset, count(*) AS n FROM written, handover GROUP BY ALL
  UNION ALL SELECT 'history', 'game_counts', count(*) FILTER (before > 0) FROM games
  UNION ALL SELECT 'live', 'game_counts', count(*) FILTER (after > before) FROM games
  UNION ALL SELECT 'history', 'longest_sessions', count(*) FILTER (before) FROM longest
  UNION ALL SELECT 'live', 'longest_sessions', count(*) FILTER (changed) FROM longest)
SELECT phase, dataset, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM phases CROSS JOIN (SELECT unnest(['enriched', 'game_presence', 'media_presence', 'app_presence', 'sessions', 'game_counts',
                                       'longest_sessions']) AS dataset)
LEFT JOIN sizes USING (phase, dataset)"""
