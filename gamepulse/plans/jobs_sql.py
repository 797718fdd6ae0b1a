"""Reference SQL (DuckDB dialect) for the jobs, over views named after the raw tables.

A deliberately plain formulation: one window per key over all its rows, JSON
functions for decoding.  It states what each job returns so the Spark plans,
which split ordered scans into chunks, can be checked against it.  Timestamps are
naive UTC.
"""

# Accepted instant form for presence dates.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"

_PRESENCE_CTES = f"""
plog AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', record_ts) AS record_ts, record_key, payload
  FROM presence_log),
pj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM plog),
pf AS (
  SELECT *,
    json_type(j, '$.date') AS t_date, json_type(j, '$.userid') AS t_user, json_type(j, '$.state') AS t_state,
    json_type(j, '$.titleid') AS t_tid, json_type(j, '$.titlename') AS t_tname,
    CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date') END AS date_txt
  FROM pj),
pt AS (
  SELECT *,
    CASE WHEN regexp_matches(date_txt, '{_ISO}')
         THEN TRY_CAST(replace(regexp_replace(date_txt, '(\\.[0-9]{{6}})[0-9]+Z$', '\\1Z'), 'Z', '') AS TIMESTAMP)
    END AS event_ts
  FROM pf),
pdec AS (
  SELECT kafka_partition, kafka_offset, record_ts, record_key, payload, event_ts,
    CASE WHEN t_user = 'VARCHAR' THEN json_extract_string(j, '$.userid') END AS userid,
    CASE WHEN t_state = 'VARCHAR' THEN json_extract_string(j, '$.state') END AS state,
    CASE WHEN t_tid = 'VARCHAR' THEN json_extract_string(j, '$.titleid') END AS titleid,
    CASE WHEN t_tname = 'VARCHAR' THEN json_extract_string(j, '$.titlename') END AS titlename,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN regexp_matches(payload, '^\\s*$') THEN 'empty_payload'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN t_date IS NULL OR t_date = 'NULL' THEN 'missing_date'
         WHEN event_ts IS NULL THEN 'bad_date'
         WHEN t_user IS NULL OR t_user = 'NULL' OR (t_user = 'VARCHAR' AND json_extract_string(j, '$.userid') = '')
              THEN 'missing_userid'
         WHEN t_user <> 'VARCHAR' OR coalesce(t_state NOT IN ('VARCHAR', 'NULL'), false)
              OR coalesce(t_tid NOT IN ('VARCHAR', 'NULL'), false)
              OR coalesce(t_tname NOT IN ('VARCHAR', 'NULL'), false) THEN 'bad_field'
    END AS reason
  FROM pt),
valid AS (
  SELECT kafka_partition, kafka_offset, record_ts, record_key, event_ts, userid, state, titleid, titlename
  FROM pdec WHERE reason IS NULL),
pages AS (
  SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, json_extract(body, '$.people') AS people
  FROM friend_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.people') = 'ARRAY'),
friends AS (
  SELECT page_id, CAST(i AS INTEGER) AS position, fetched_at,
    json_extract_string(people, '$[' || i || '].xuid') AS userid,
    json_extract_string(people, '$[' || i || '].displayName') AS display_name,
    json_extract_string(people, '$[' || i || '].realName') AS real_name,
    json_extract_string(people, '$[' || i || '].displayPicRaw') AS profile_pic_url,
    json_extract_string(people, '$[' || i || '].gamertag') AS gamertag
  FROM pages, range(CAST(json_array_length(people) AS BIGINT)) AS r(i)
  WHERE json_type(people, '$[' || i || ']') = 'OBJECT'),
profiles AS (
  SELECT userid, display_name, gamertag, real_name, profile_pic_url FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
    FROM friends WHERE userid IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, max(event_ts) OVER (PARTITION BY userid ORDER BY record_ts, kafka_partition, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ts
  FROM valid),
kept AS (
  SELECT * FROM marked
  WHERE (high_water_ts IS NULL OR event_ts >= high_water_ts)
    AND NOT (state IS NOT DISTINCT FROM 'Online' AND titleid IS NULL)),
enriched AS (
  SELECT k.kafka_partition, k.kafka_offset, k.record_ts, k.event_ts,
    coalesce(p.gamertag, 'unknown') AS key, p.gamertag, p.real_name, p.profile_pic_url,
    k.state, k.titleid, k.titlename, k.userid
  FROM kept k LEFT JOIN profiles p ON k.userid = p.userid),
split AS (
  SELECT * EXCLUDE (userid),
    CASE WHEN titleid IN ('328178078', '1864271209', '750323071') THEN 'APP'
         WHEN titleid IN ('1509068581', '1749265960', '1824269336', '1715639942', '1826276761', '1943777318',
                          '122001257', '327370029') THEN 'MEDIA'
         ELSE 'GAME' END AS title_type
  FROM enriched WHERE state IS NULL OR state NOT IN ('Offline', 'Away')),
act AS (
  SELECT *, CASE WHEN state IN ('Offline', 'Away') THEN NULL ELSE coalesce(titleid, '') END AS activity
  FROM enriched),
lagged AS (
  SELECT *, lag(activity) OVER w AS prev_activity, row_number() OVER w AS rn
  FROM act WINDOW w AS (PARTITION BY key ORDER BY record_ts, kafka_partition, kafka_offset)),
changes AS (
  SELECT * FROM lagged
  WHERE (rn = 1 AND activity IS NOT NULL) OR (rn > 1 AND activity IS DISTINCT FROM prev_activity)),
paired AS (
  SELECT *, lead(event_ts) OVER w AS end_ts, lead(kafka_partition) OVER w AS close_partition,
    lead(kafka_offset) OVER w AS close_offset, lead(record_ts) OVER w AS close_record_ts,
    lead(activity) OVER w AS close_activity
  FROM changes WINDOW w AS (PARTITION BY key ORDER BY record_ts, kafka_partition, kafka_offset)),
all_sessions AS (
  SELECT key, event_ts AS start_ts, end_ts,
    CAST(floor((epoch_us(end_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS duration_s,
    gamertag, real_name, profile_pic_url, state, coalesce(titleid, '') AS titleid, titlename,
    close_partition, close_offset, close_record_ts,
    close_activity,
    CASE WHEN titleid IN ('328178078', '1864271209', '750323071') THEN 'APP'
         WHEN titleid IN ('1509068581', '1749265960', '1824269336', '1715639942', '1826276761', '1943777318',
                          '122001257', '327370029') THEN 'MEDIA'
         ELSE 'GAME' END AS title_type
  FROM paired WHERE activity IS NOT NULL AND close_offset IS NOT NULL),
sessions AS (
  SELECT * EXCLUDE (title_type, close_activity) FROM all_sessions
  WHERE title_type = 'GAME' AND duration_s < 32400)"""

_ACHIEVEMENT_CTES = """
alog AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', record_ts) AS record_ts, record_key, payload
  FROM achievement_log),
aj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM alog),
adec AS (
  SELECT kafka_partition, kafka_offset, record_ts, payload,
    CASE WHEN json_type(j, '$.gamertag') = 'VARCHAR' THEN json_extract_string(j, '$.gamertag') END AS gamertag,
    CASE WHEN json_type(j, '$.gamerscore') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(j, '$.gamerscore') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(j, '$.gamerscore') AS INTEGER)
         WHEN json_type(j, '$.gamerscore') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.gamerscore'), '^[0-9]+$')
              AND TRY_CAST(json_extract_string(j, '$.gamerscore') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.gamerscore') AS INTEGER) END AS gamerscore,
    CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date') END AS date,
    CASE WHEN json_type(j, '$.gamername') = 'VARCHAR' THEN json_extract_string(j, '$.gamername') END AS gamername,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
    CASE WHEN json_type(j, '$.icon') = 'VARCHAR' THEN json_extract_string(j, '$.icon') END AS icon,
    CASE WHEN json_type(j, '$.contentname') = 'VARCHAR' THEN json_extract_string(j, '$.contentname') END AS contentname,
    CASE WHEN json_type(j, '$.contentimage') = 'VARCHAR' THEN json_extract_string(j, '$.contentimage') END AS contentimage,
    CASE WHEN json_type(j, '$.platform') = 'VARCHAR' THEN json_extract_string(j, '$.platform') END AS platform,
    CASE WHEN json_type(j, '$.rarityscore') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(j, '$.rarityscore') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(j, '$.rarityscore') AS INTEGER)
         WHEN json_type(j, '$.rarityscore') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.rarityscore'), '^[0-9]+$')
              AND TRY_CAST(json_extract_string(j, '$.rarityscore') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.rarityscore') AS INTEGER) END AS rarityscore,
    CASE WHEN json_type(j, '$.raritycategory') = 'VARCHAR' THEN json_extract_string(j, '$.raritycategory') END
      AS raritycategory,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN regexp_matches(payload, '^\\s*$') THEN 'empty_payload'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN coalesce(json_type(j, '$.gamertag') <> 'VARCHAR', true) THEN 'missing_gamertag' END AS reason
  FROM aj),
achievements AS (
  SELECT kafka_partition, kafka_offset, record_ts, gamertag, gamerscore, date, gamername, name, description, icon,
    contentname, contentimage, platform, rarityscore, raritycategory
  FROM adec WHERE reason IS NULL),
known AS (
  SELECT * FROM achievements a
  WHERE EXISTS (SELECT 1 FROM friends f WHERE f.gamertag = a.gamertag)),
known_weeks AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(record_ts) / 604800000000.0) AS BIGINT) * 604800000000) AS week_start,
    make_timestamp((CAST(floor(epoch_us(record_ts) / 604800000000.0) AS BIGINT) + 1) * 604800000000) AS week_end,
    max(record_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ts
  FROM known),
counted AS (
  SELECT * FROM known_weeks WHERE stream_ts IS NULL OR stream_ts < week_end),
weekly AS (
  SELECT gamertag, week_start, any_value(week_end) AS week_end, CAST(sum(gamerscore) AS BIGINT) AS score
  FROM counted GROUP BY gamertag, week_start)"""

BASE_CTES = "WITH" + _PRESENCE_CTES + "," + _ACHIEVEMENT_CTES + "\n"

# The same chain with each unlisted player keyed 'unknown:<userid>' instead of sharing 'unknown'.
ISOLATED_CTES = BASE_CTES.replace("coalesce(p.gamertag, 'unknown') AS key",
                                  "coalesce(p.gamertag, 'unknown:' || k.userid) AS key")

_ENRICHED_COLS = ("kafka_partition, kafka_offset, record_ts, event_ts, key, gamertag, real_name, profile_pic_url, "
                  "state, titleid, titlename")
_SESSION_COLS = ("key, start_ts, end_ts, duration_s, gamertag, real_name, profile_pic_url, state, titleid, "
                 "titlename, close_partition, close_offset, close_record_ts")

REPLAYED_PRESENCE_SQL = BASE_CTES + "SELECT kafka_partition, kafka_offset, record_ts, record_key, payload FROM plog"
DECODED_PRESENCE_SQL = BASE_CTES + "SELECT * EXCLUDE (reason, payload) FROM pdec WHERE reason IS NULL"
QUARANTINED_PRESENCE_SQL = BASE_CTES + (
    "SELECT kafka_partition, kafka_offset, record_ts, payload, reason FROM pdec WHERE reason IS NOT NULL")
DECODED_ACHIEVEMENTS_SQL = BASE_CTES + "SELECT * FROM achievements"
QUARANTINED_ACHIEVEMENTS_SQL = BASE_CTES + (
    "SELECT kafka_partition, kafka_offset, record_ts, payload, reason FROM adec WHERE reason IS NOT NULL")
FRIEND_LIST_SQL = BASE_CTES + "SELECT * FROM friends"
LATEST_PROFILES_SQL = BASE_CTES + "SELECT * FROM profiles"
ENRICHED_PRESENCE_SQL = BASE_CTES + f"SELECT {_ENRICHED_COLS} FROM enriched"
ENRICHED_ISOLATED_SQL = BASE_CTES + (
    "SELECT kafka_partition, kafka_offset, record_ts, event_ts, "
    "CASE WHEN key = 'unknown' THEN 'unknown:' || userid ELSE key END AS key, gamertag, real_name, "
    "profile_pic_url, state, titleid, titlename FROM enriched")
SPLIT_PRESENCE_SQL = BASE_CTES + "SELECT * FROM split"
STALE_PRESENCE_SQL = BASE_CTES + (
    "SELECT kafka_partition, kafka_offset, record_ts, userid, event_ts, state, titleid, titlename, high_water_ts, "
    "CAST(floor((epoch_us(high_water_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag_s "
    "FROM marked WHERE event_ts < high_water_ts")
ALL_CLOSED_SESSIONS_SQL = BASE_CTES + "SELECT * EXCLUDE (close_activity) FROM all_sessions"
PLAY_SESSIONS_SQL = BASE_CTES + "SELECT * FROM sessions"
IMPLAUSIBLE_SESSIONS_SQL = BASE_CTES + "SELECT * EXCLUDE (close_activity) FROM all_sessions WHERE duration_s >= 32400"
LONGEST_SESSIONS_SQL = BASE_CTES + f"""
SELECT {_SESSION_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY duration_s DESC, close_record_ts, close_partition,
                                                         close_offset) AS rn
  FROM sessions) WHERE rn = 1"""
GAMES_PLAYED_SQL = BASE_CTES + (
    "SELECT key, count(DISTINCT coalesce(titleid, '')) AS games_played FROM split WHERE title_type = 'GAME' "
    "GROUP BY key")
GAMES_PLAYED_STRICT_SQL = BASE_CTES + (
    "SELECT key, count(DISTINCT titleid) AS games_played FROM split WHERE title_type = 'GAME' "
    "AND titleid IS NOT NULL GROUP BY key")
TITLED_GAME_PRESENCE_SQL = BASE_CTES + "SELECT * FROM split WHERE title_type = 'GAME' AND titleid IS NOT NULL"
KNOWN_ACHIEVEMENTS_SQL = BASE_CTES + "SELECT * FROM known"
WEEKLY_GAMERSCORE_SQL = BASE_CTES + "SELECT * FROM weekly"
LATE_ACHIEVEMENTS_SQL = BASE_CTES + (
    "SELECT kafka_partition, kafka_offset, record_ts, gamertag, gamerscore, week_start, week_end, stream_ts "
    "FROM known_weeks WHERE stream_ts >= week_end")
WEEKLY_SCORE_ALL_ROWS_SQL = BASE_CTES + (
    "SELECT gamertag, week_start, any_value(week_end) AS week_end, CAST(sum(gamerscore) AS BIGINT) AS score "
    "FROM known_weeks GROUP BY gamertag, week_start")
WEEKLY_SCORE_HISTORY_SQL = BASE_CTES + (
    "SELECT kafka_partition, kafka_offset, gamertag, week_start, CAST(sum(gamerscore) OVER "
    "(PARTITION BY gamertag, week_start ORDER BY kafka_partition, kafka_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS score FROM counted")
OPEN_SESSIONS_SQL = BASE_CTES + """
SELECT key, event_ts AS start_ts, coalesce(titleid, '') AS titleid, titlename, state, gamertag, real_name,
  kafka_partition AS open_partition, kafka_offset AS open_offset
FROM paired WHERE activity IS NOT NULL AND close_offset IS NULL"""
GAME_LIBRARY_SQL = BASE_CTES + """
SELECT t.key, t.titleid, t.titlename, p.gamertag, p.real_name FROM (
  SELECT key, coalesce(titleid, '') AS titleid, titlename,
    row_number() OVER (PARTITION BY key, coalesce(titleid, '') ORDER BY record_ts, kafka_partition, kafka_offset) AS rn
  FROM split WHERE title_type = 'GAME') t
JOIN (
  SELECT key, gamertag, real_name,
    row_number() OVER (PARTITION BY key ORDER BY record_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM split WHERE title_type = 'GAME') p ON t.key = p.key AND p.rn = 1
WHERE t.rn = 1"""
GAMES_PLAYED_HISTORY_SQL = BASE_CTES + """
SELECT kafka_partition, kafka_offset, record_ts, key, titleid,
  CAST(sum(first_flag) OVER (PARTITION BY key ORDER BY record_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS games_played
FROM (
  SELECT kafka_partition, kafka_offset, record_ts, key, coalesce(titleid, '') AS titleid,
    CASE WHEN row_number() OVER (PARTITION BY key, coalesce(titleid, '')
                                 ORDER BY record_ts, kafka_partition, kafka_offset) = 1 THEN 1 ELSE 0 END AS first_flag
  FROM split WHERE title_type = 'GAME')"""
LONGEST_SESSION_HISTORY_SQL = BASE_CTES + """
SELECT close_partition, close_offset, key, h.cp AS holder_close_partition, h.co AS holder_close_offset,
  h.d AS holder_duration_s, h.t AS holder_titleid, h.s AS holder_start_ts
FROM (
  SELECT close_partition, close_offset, key,
    max({'d': duration_s, 'r': -epoch_us(close_record_ts), 'p': -close_partition, 'o': -close_offset,
         'cp': close_partition, 'co': close_offset, 't': titleid, 's': start_ts})
      OVER (PARTITION BY key ORDER BY close_record_ts, close_partition, close_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
  FROM sessions)"""
SESSIONS_ISOLATED_SQL = ISOLATED_CTES + "SELECT * FROM sessions"
GAME_COUNTS_HEX_SQL = BASE_CTES + (
    "SELECT key AS message_key, printf('%08X', count(DISTINCT coalesce(titleid, ''))) AS value_hex "
    "FROM split WHERE title_type = 'GAME' GROUP BY key")
LIVE_PLAYERS_BY_TITLE_SQL = BASE_CTES + """
SELECT coalesce(titleid, '') AS titleid, count(*) AS live_keys
FROM paired WHERE activity IS NOT NULL AND close_offset IS NULL GROUP BY 1"""
OVERDUE_SESSIONS_SQL = BASE_CTES + """
SELECT kafka_partition AS open_partition, kafka_offset AS open_offset, key, record_ts AS opened_ts,
  record_ts + INTERVAL 9 HOUR AS deadline_ts, activity AS titleid, titlename
FROM paired
WHERE activity IS NOT NULL AND record_ts + INTERVAL 9 HOUR <= (SELECT max(record_ts) FROM plog)
  AND (close_record_ts IS NULL OR close_record_ts >= record_ts + INTERVAL 9 HOUR)"""
QUARANTINE_COUNTS_SQL = BASE_CTES + """
SELECT 'presence' AS source, reason, count(*) AS messages FROM pdec WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'achievements' AS source, reason, count(*) AS messages FROM adec WHERE reason IS NOT NULL GROUP BY reason"""
_STREAMED_DATASET_COUNTS = """
SELECT 'enriched' AS dataset, count(*) AS rows FROM enriched
UNION ALL SELECT 'game_presence', count(*) FROM split WHERE title_type = 'GAME'
UNION ALL SELECT 'media_presence', count(*) FROM split WHERE title_type = 'MEDIA'
UNION ALL SELECT 'app_presence', count(*) FROM split WHERE title_type = 'APP'
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'game_counts', count(DISTINCT key) FROM split WHERE title_type = 'GAME'
UNION ALL SELECT 'known_achievements', count(*) FROM known
UNION ALL SELECT 'longest_sessions', count(DISTINCT key) FROM sessions"""
STREAMED_DATASET_COUNTS_SQL = BASE_CTES + _STREAMED_DATASET_COUNTS
PUBLISHED_DATASET_COUNTS_SQL = BASE_CTES + _STREAMED_DATASET_COUNTS + """
UNION ALL SELECT 'weekly_scores', count(*) FROM weekly"""
