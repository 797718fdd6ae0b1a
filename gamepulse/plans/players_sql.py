"""Reference SQL (DuckDB dialect) for the reports on players, on top of the job CTEs in ``jobs_sql``."""

from gamepulse.plans.jobs_sql import BASE_CTES

PLAYER_FEED_SQL = BASE_CTES + """,
tried AS (
  SELECT *, row_number() OVER (PARTITION BY key, coalesce(titleid, '') ORDER BY record_ts, kafka_partition, kafka_offset) AS rn
  FROM split WHERE title_type = 'GAME'),
ranked AS (
  SELECT *, max(duration_s) OVER (PARTITION BY key ORDER BY close_record_ts, close_partition, close_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS longest FROM sessions),
items AS (
  SELECT key, event_ts AS item_ts, 1 AS k, 'new_game' AS kind, titlename AS name, CAST(NULL AS BIGINT) AS amount,
    kafka_partition AS source_partition, kafka_offset AS source_offset FROM tried WHERE rn = 1
  UNION ALL SELECT key, end_ts, 2, 'session', titlename, duration_s, close_partition, close_offset FROM sessions
  UNION ALL SELECT key, end_ts, 3, 'record', titlename, duration_s, close_partition, close_offset FROM ranked
    WHERE longest IS NULL OR duration_s > longest
  UNION ALL SELECT gamertag, record_ts, 4, 'achievement', name, gamerscore, kafka_partition, kafka_offset FROM known)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY item_ts, k, source_partition, source_offset) AS position,
  item_ts, kind, name, amount, source_partition, source_offset
FROM items WHERE key <> 'unknown'"""

PROFILE_HISTORY_SQL = BASE_CTES + """,
fetches AS (
  SELECT *, row_number() OVER (PARTITION BY userid, fetched_at ORDER BY page_id DESC, position DESC) AS rn
  FROM friends WHERE userid IS NOT NULL),
entries AS (
  SELECT *, lag({'d': display_name, 'g': gamertag, 'r': real_name, 'p': profile_pic_url}) OVER w AS before,
    row_number() OVER w AS nth
  FROM fetches WHERE rn = 1 WINDOW w AS (PARTITION BY userid ORDER BY fetched_at))
SELECT userid, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY userid ORDER BY fetched_at) AS valid_to,
  display_name, gamertag, real_name, profile_pic_url
FROM entries
WHERE nth = 1 OR display_name IS DISTINCT FROM before.d OR gamertag IS DISTINCT FROM before.g
  OR real_name IS DISTINCT FROM before.r OR profile_pic_url IS DISTINCT FROM before.p"""

SCORE_ACROSS_RENAMES_SQL = BASE_CTES + """,
owners AS (
  SELECT gamertag, userid FROM friends WHERE gamertag IS NOT NULL AND userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gamertag ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1)
SELECT o.userid, any_value(p.gamertag) AS gamertag, count(DISTINCT k.gamertag) AS tags, count(*) AS achievements,
  CAST(sum(k.gamerscore) AS BIGINT) AS score
FROM known k LEFT JOIN owners o ON o.gamertag = k.gamertag LEFT JOIN profiles p ON p.userid = o.userid
GROUP BY o.userid"""

LAST_SEVEN_DAYS_LEAGUE_SQL = BASE_CTES + """,
scored AS (SELECT gamertag, CAST(record_ts AS DATE) AS earned, gamerscore FROM known WHERE gamerscore IS NOT NULL),
days AS (SELECT DISTINCT earned + CAST(i AS INTEGER) AS day FROM scored, range(7) AS r(i)
         WHERE earned + CAST(i AS INTEGER) <= (SELECT max(earned) FROM scored)),
totals AS (
  SELECT day, gamertag, CAST(sum(gamerscore) AS BIGINT) AS score
  FROM days JOIN scored ON earned BETWEEN day - 6 AND day GROUP BY day, gamertag)
SELECT day, gamertag, score, rank() OVER (PARTITION BY day ORDER BY score DESC) AS position FROM totals"""
