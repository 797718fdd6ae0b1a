"""Reference SQL (DuckDB dialect) for the reports, on top of the job CTEs in ``jobs_sql``.

Plain formulations (whole-group windows, direct joins) stating what each report
returns; the Spark plans are compared with them.
"""

from gamepulse.plans.jobs_sql import BASE_CTES

_WEEK_US = 604800000000
_DAY_US = 86400000000


def _week(ts: str) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({ts}) / {_WEEK_US}.0) AS BIGINT) * {_WEEK_US})"


def _day(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


PLAYTIME_PER_TITLE_DAILY_SQL = BASE_CTES + f"""
SELECT titleid, {_day('start_ts')} AS day, count(*) AS sessions, count(DISTINCT key) AS players,
  CAST(sum(duration_s) AS BIGINT) AS total_s
FROM sessions GROUP BY 1, 2"""

WEEKLY_PLAYTIME_PER_PLAYER_SQL = BASE_CTES + f"""
SELECT key, {_week('start_ts')} AS week_start, count(*) AS sessions, CAST(sum(duration_s) AS BIGINT) AS total_s,
  max(duration_s) AS longest_s, count(DISTINCT titleid) AS titles
FROM sessions GROUP BY 1, 2"""

SESSION_LENGTH_HISTOGRAM_SQL = BASE_CTES + """
SELECT title_type,
  CASE WHEN duration_s < 0 THEN 'negative' WHEN duration_s < 60 THEN '0-1m' WHEN duration_s < 600 THEN '1-10m'
       WHEN duration_s < 1800 THEN '10-30m' WHEN duration_s < 3600 THEN '30-60m' WHEN duration_s < 7200 THEN '1-2h'
       WHEN duration_s < 14400 THEN '2-4h' WHEN duration_s < 32400 THEN '4-9h' ELSE '9h+' END AS bucket,
  count(*) AS sessions, CAST(sum(duration_s) AS BIGINT) AS total_s
FROM all_sessions GROUP BY 1, 2"""

TITLE_SWITCHES_SQL = BASE_CTES + """
SELECT titleid AS from_titleid, close_activity AS to_titleid, count(*) AS switches, count(DISTINCT key) AS players
FROM all_sessions WHERE close_activity IS NOT NULL GROUP BY 1, 2"""

PEAK_CONCURRENT_SESSIONS_SQL = BASE_CTES + """,
deltas AS (
  SELECT titleid, start_ts AS t, 1 AS d FROM sessions WHERE duration_s > 0
  UNION ALL SELECT titleid, end_ts AS t, -1 AS d FROM sessions WHERE duration_s > 0),
net AS (SELECT titleid, t, sum(d) AS net FROM deltas GROUP BY 1, 2),
conc AS (SELECT titleid, t, sum(net) OVER (PARTITION BY titleid ORDER BY t) AS c FROM net)
SELECT titleid, CAST(max(c) AS BIGINT) AS peak, arg_min(t, (-c, t)) AS peak_ts FROM conc GROUP BY 1"""

DAILY_ACTIVE_PLAYERS_SQL = BASE_CTES + f"""
SELECT {_day('event_ts')} AS day, count(*) AS events, count(DISTINCT key) AS active_keys,
  count(DISTINCT CASE WHEN title_type = 'GAME' THEN key END) AS game_keys
FROM split GROUP BY 1"""

TOP_TITLES_BY_PLAYERS_SQL = BASE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY players DESC, events DESC, titleid) AS INTEGER) AS rank, titleid, players,
  events
FROM (SELECT coalesce(titleid, '') AS titleid, count(DISTINCT key) AS players, count(*) AS events
      FROM split WHERE title_type = 'GAME' GROUP BY 1)
QUALIFY rank <= 20"""

PLAYER_ACTIVITY_MIX_SQL = BASE_CTES + """
SELECT key, count(*) AS events, count(*) FILTER (WHERE title_type = 'GAME') AS game_events,
  count(*) FILTER (WHERE title_type = 'MEDIA') AS media_events, count(*) FILTER (WHERE title_type = 'APP') AS app_events,
  (count(*) FILTER (WHERE title_type = 'GAME')) / count(*) AS game_share
FROM split GROUP BY key"""

TITLE_NAME_VARIANTS_SQL = BASE_CTES + """
SELECT titleid, count(DISTINCT titlename) AS variants, list_sort(list(DISTINCT titlename)) AS names,
  arg_min(titlename, (record_ts, kafka_partition, kafka_offset)) AS first_name
FROM valid WHERE titleid IS NOT NULL AND titlename IS NOT NULL
GROUP BY titleid HAVING count(DISTINCT titlename) >= 2"""

NEW_TITLE_ADOPTION_DAILY_SQL = BASE_CTES + f"""
SELECT titleid, {_day('event_ts')} AS day, count(*) AS new_players FROM (
  SELECT coalesce(titleid, '') AS titleid, event_ts,
    row_number() OVER (PARTITION BY key, coalesce(titleid, '') ORDER BY record_ts, kafka_partition, kafka_offset) AS rn
  FROM split WHERE title_type = 'GAME') WHERE rn = 1 GROUP BY 1, 2"""

ACHIEVEMENTS_DURING_SESSIONS_SQL = BASE_CTES + """
SELECT s.close_partition, s.close_offset, s.key, s.duration_s, count(k.gamertag) AS achievements,
  CAST(coalesce(sum(k.gamerscore), 0) AS BIGINT) AS score
FROM sessions s LEFT JOIN known k
  ON k.gamertag = s.key AND k.record_ts >= s.start_ts AND k.record_ts < s.end_ts
WHERE s.key <> 'unknown'
GROUP BY s.close_partition, s.close_offset, s.key, s.duration_s"""

INACTIVE_PLAYERS_SQL = BASE_CTES + f""",
ks AS (SELECT * FROM split WHERE key <> 'unknown'),
last AS (SELECT key, max(event_ts) AS last_seen_ts FROM ks GROUP BY key),
fin AS (SELECT max(event_ts) AS end_ts FROM ks)
SELECT key, last_seen_ts,
  CAST(floor((epoch_us(end_ts) - epoch_us(last_seen_ts)) / {_DAY_US}.0) AS BIGINT) AS days_inactive
FROM last, fin WHERE epoch_us(end_ts) - epoch_us(last_seen_ts) > 7 * {_DAY_US}"""

PLAY_STREAKS_SQL = BASE_CTES + """,
days AS (SELECT DISTINCT key, CAST(start_ts AS DATE) AS day FROM sessions WHERE key <> 'unknown'),
runs AS (SELECT key, day, day - CAST(row_number() OVER (PARTITION BY key ORDER BY day) AS INTEGER) AS grp FROM days),
per AS (SELECT key, grp, count(*) AS len, min(day) AS start FROM runs GROUP BY key, grp)
SELECT key, CAST(max(len) AS BIGINT) AS streak_days, arg_min(start, (-len, start)) AS streak_start,
  CAST(sum(len) AS BIGINT) AS play_days
FROM per GROUP BY key"""

_LONGEST = """(SELECT key, duration_s FROM (
    SELECT key, duration_s, row_number() OVER (PARTITION BY key ORDER BY duration_s DESC, close_record_ts,
      close_partition, close_offset) AS rn FROM sessions) WHERE rn = 1)"""

PLAYER_SUMMARY_SQL = BASE_CTES + f""",
gp AS (SELECT key, count(DISTINCT coalesce(titleid, '')) AS games_played FROM split WHERE title_type = 'GAME'
       GROUP BY key),
sc AS (SELECT gamertag, CAST(sum(gamerscore) AS BIGINT) AS score FROM known GROUP BY gamertag)
SELECT e.key, count(*) AS events, max(e.event_ts) AS last_seen_ts, CAST(coalesce(any_value(gp.games_played), 0) AS BIGINT)
  AS games_played, any_value(l.duration_s) AS longest_s, any_value(sc.score) AS score
FROM enriched e LEFT JOIN gp ON gp.key = e.key LEFT JOIN {_LONGEST} l ON l.key = e.key
  LEFT JOIN sc ON sc.gamertag = e.key
GROUP BY e.key"""

WEEKLY_RETENTION_SQL = BASE_CTES + f""",
wk AS (SELECT DISTINCT key, CAST(floor(epoch_us(event_ts) / {_WEEK_US}.0) AS BIGINT) AS w FROM split
       WHERE key <> 'unknown')
SELECT make_timestamp(a.w * {_WEEK_US}) AS week_start, count(*) AS active, count(b.key) AS retained,
  count(b.key) / count(*) AS retention
FROM wk a LEFT JOIN wk b ON a.key = b.key AND b.w = a.w + 1 GROUP BY a.w"""

UNKNOWN_KEY_SHARE_SQL = BASE_CTES + f"""
SELECT {_day('event_ts')} AS day, count(*) AS events, count(*) FILTER (WHERE key = 'unknown') AS unknown_events,
  count(DISTINCT CASE WHEN key = 'unknown' THEN userid END) AS unknown_users,
  (count(*) FILTER (WHERE key = 'unknown')) / count(*) AS unknown_share
FROM enriched GROUP BY 1"""

TITLE_TYPE_CATALOG_SQL = BASE_CTES + """
SELECT coalesce(titleid, '') AS titleid,
  CASE WHEN titleid IN ('328178078', '1864271209', '750323071') THEN 'APP'
       WHEN titleid IN ('1509068581', '1749265960', '1824269336', '1715639942', '1826276761', '1943777318',
                        '122001257', '327370029') THEN 'MEDIA' ELSE 'GAME' END AS title_type,
  count(*) AS events, count(DISTINCT userid) AS users
FROM valid GROUP BY 1, 2"""

UNKNOWN_PRESENCE_USERS_SQL = BASE_CTES + """
SELECT userid, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.userid = v.userid) GROUP BY userid"""

PRESENCE_QUALITY_BY_PARTITION_SQL = BASE_CTES + """,
dl AS (SELECT kafka_partition, count(*) AS delivered, count(DISTINCT kafka_offset) AS messages,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset FROM presence_log GROUP BY 1),
inv AS (SELECT kafka_partition, count(*) AS invalid FROM pdec WHERE reason IS NOT NULL GROUP BY 1),
fate AS (SELECT kafka_partition,
    count(*) FILTER (WHERE event_ts < high_water_ts) AS stale,
    count(*) FILTER (WHERE NOT coalesce(event_ts < high_water_ts, false)
                      AND state IS NOT DISTINCT FROM 'Online' AND titleid IS NULL) AS incomplete,
    count(*) FILTER (WHERE NOT coalesce(event_ts < high_water_ts, false)
                      AND NOT (state IS NOT DISTINCT FROM 'Online' AND titleid IS NULL)) AS enriched
  FROM marked GROUP BY 1)
SELECT dl.kafka_partition, delivered, messages, delivered - messages AS redelivered, coalesce(invalid, 0) AS invalid,
  coalesce(stale, 0) AS stale, coalesce(incomplete, 0) AS incomplete, coalesce(enriched, 0) AS enriched,
  min_offset, max_offset
FROM dl LEFT JOIN inv USING (kafka_partition) LEFT JOIN fate USING (kafka_partition)"""

INGEST_DELAY_BY_HOUR_SQL = BASE_CTES + """
SELECT date_trunc('hour', record_ts) AS hour, count(*) AS messages,
  avg(epoch_us(record_ts) - epoch_us(event_ts)) / 1000000.0 AS mean_delay_s,
  max(epoch_us(record_ts) - epoch_us(event_ts)) / 1000000.0 AS max_delay_s,
  count(*) FILTER (WHERE epoch_us(record_ts) - epoch_us(event_ts) > 3600000000) AS behind_1h
FROM valid GROUP BY 1"""

REPEATED_PRESENCE_PAYLOADS_SQL = BASE_CTES + """
SELECT payload, count(*) AS copies,
  arg_min(kafka_partition, (record_ts, kafka_partition, kafka_offset)) AS first_partition,
  arg_min(kafka_offset, (record_ts, kafka_partition, kafka_offset)) AS first_offset
FROM plog WHERE payload IS NOT NULL AND payload <> '' GROUP BY payload HAVING count(*) >= 2"""

GAMERTAG_RENAMES_SQL = BASE_CTES + """,
firsts AS (SELECT userid, gamertag, min((fetched_at, page_id, position)) AS first_at FROM friends
           WHERE userid IS NOT NULL AND gamertag IS NOT NULL GROUP BY 1, 2)
SELECT f.userid, list(f.gamertag ORDER BY f.first_at) AS gamertags, any_value(p.gamertag) AS latest_gamertag
FROM firsts f LEFT JOIN profiles p ON p.userid = f.userid
GROUP BY f.userid HAVING count(*) >= 2"""

ALL_TIME_GAMERSCORE_SQL = BASE_CTES + """
SELECT gamertag, count(*) AS achievements, CAST(sum(gamerscore) AS BIGINT) AS score, min(record_ts) AS first_ts,
  max(record_ts) AS last_ts
FROM known GROUP BY gamertag"""

PLAYER_RARITY_PROFILE_SQL = BASE_CTES + """
SELECT gamertag, count(*) AS achievements, count(*) FILTER (WHERE raritycategory = 'Rare') AS rare,
  count(*) FILTER (WHERE raritycategory = 'Common') AS common,
  count(*) FILTER (WHERE raritycategory IS NULL OR raritycategory NOT IN ('Rare', 'Common')) AS other,
  (count(*) FILTER (WHERE raritycategory = 'Rare')) / count(*) AS rare_share,
  avg(rarityscore) AS mean_rarityscore
FROM known GROUP BY gamertag"""

WEEKLY_TITLE_ACHIEVEMENTS_SQL = BASE_CTES + """
SELECT contentname, week_start, count(*) AS achievements, count(DISTINCT gamertag) AS players,
  CAST(sum(gamerscore) AS BIGINT) AS score, count(*) FILTER (WHERE raritycategory = 'Rare') AS rare
FROM counted GROUP BY contentname, week_start"""

WEEKLY_LEAGUE_TABLE_SQL = BASE_CTES + """
SELECT week_start, gamertag, score, rank() OVER (PARTITION BY week_start ORDER BY score DESC) AS position
FROM weekly WHERE score IS NOT NULL"""

# Weeks that every partition of the achievement log has passed with a known player's achievement.
FINAL_LEAGUE_SQL = BASE_CTES + """,
reached AS (SELECT min(last) AS ts FROM (
  SELECT max(k.record_ts) AS last FROM (SELECT DISTINCT kafka_partition FROM achievement_log) p
  LEFT JOIN known k USING (kafka_partition) GROUP BY kafka_partition)),
all_reached AS (SELECT count(DISTINCT kafka_partition) = (SELECT count(DISTINCT kafka_partition) FROM known) AS ok FROM achievement_log)
SELECT week_start, gamertag, score, rank() OVER (PARTITION BY week_start ORDER BY score DESC) AS position
FROM weekly, reached, all_reached WHERE score IS NOT NULL AND ok AND reached.ts >= week_start + INTERVAL 7 DAY"""

LEAGUE_POSITION_CHANGES_SQL = BASE_CTES + """,
lt AS (SELECT week_start, gamertag, score, rank() OVER (PARTITION BY week_start ORDER BY score DESC) AS position
       FROM weekly WHERE score IS NOT NULL)
SELECT a.week_start, a.gamertag, a.position, b.position AS previous_position, b.position - a.position AS change
FROM lt a LEFT JOIN lt b ON b.gamertag = a.gamertag AND b.week_start = a.week_start - INTERVAL 7 DAY"""

UNKNOWN_ACHIEVEMENT_TAGS_SQL = BASE_CTES + r""",
tags AS (SELECT DISTINCT gamertag FROM friends WHERE gamertag IS NOT NULL),
norm AS (SELECT DISTINCT lower(regexp_replace(gamertag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS n FROM tags)
SELECT a.gamertag, count(*) AS messages, CAST(sum(a.gamerscore) AS BIGINT) AS score,
  bool_or(norm.n IS NOT NULL) AS near_match
FROM achievements a
LEFT JOIN norm ON norm.n = lower(regexp_replace(a.gamertag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.gamertag = a.gamertag)
GROUP BY a.gamertag"""

HOT_KEY_PROFILE_SQL = BASE_CTES + """,
per_chunk AS (SELECT key, CAST(floor(epoch_us(record_ts) / 3600000000.0) AS BIGINT) AS chunk, count(*) AS n
              FROM enriched GROUP BY 1, 2),
per_key AS (SELECT key, sum(n) AS events, max(n) AS peak_chunk_events, count(*) AS chunks FROM per_chunk GROUP BY key)
SELECT key, CAST(events AS BIGINT) AS events, CAST(peak_chunk_events AS BIGINT) AS peak_chunk_events,
  CAST(chunks AS BIGINT) AS chunks, events / (SELECT sum(events) FROM per_key) AS share
FROM per_key"""
