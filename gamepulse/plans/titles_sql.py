"""Reference SQL (DuckDB dialect) for the reports that compare games, on top of the job CTEs in ``jobs_sql``."""

from gamepulse.plans.jobs_sql import BASE_CTES

SIMILAR_TITLES_SQL = BASE_CTES + """,
owned AS (SELECT DISTINCT key, titleid FROM split WHERE title_type = 'GAME' AND key <> 'unknown' AND titleid <> ''),
players AS (SELECT titleid, count(*) AS n FROM owned GROUP BY titleid),
pairs AS (
  SELECT a.titleid, b.titleid AS similar_titleid, count(*) AS shared
  FROM owned a JOIN owned b ON a.key = b.key AND a.titleid <> b.titleid GROUP BY 1, 2),
alike AS (
  SELECT pairs.*, shared / (pa.n + pb.n - shared) AS similarity
  FROM pairs JOIN players pa ON pa.titleid = pairs.titleid JOIN players pb ON pb.titleid = similar_titleid)
SELECT titleid, row_number() OVER (PARTITION BY titleid ORDER BY similarity DESC, shared DESC, similar_titleid) AS position,
  similar_titleid, shared, similarity
FROM alike QUALIFY position <= 10"""

TITLE_COHORT_RETENTION_SQL = BASE_CTES + """,
weeks AS (
  SELECT DISTINCT key, coalesce(titleid, '') AS titleid, CAST(floor(epoch_us(event_ts) / 604800000000.0) AS BIGINT) AS week
  FROM split WHERE title_type = 'GAME' AND key <> 'unknown'),
started AS (SELECT key, titleid, min(week) AS cohort FROM weeks GROUP BY key, titleid),
sizes AS (SELECT titleid, cohort, count(*) AS cohort_size FROM started GROUP BY titleid, cohort)
SELECT s.titleid, make_timestamp(s.cohort * 604800000000) AS cohort_week, week - s.cohort AS weeks_later, cohort_size,
  count(*) AS players, count(*) / cohort_size AS retention
FROM weeks w JOIN started s ON s.key = w.key AND s.titleid = w.titleid
  JOIN sizes z ON z.titleid = s.titleid AND z.cohort = s.cohort
GROUP BY s.titleid, s.cohort, week, cohort_size"""

HOURLY_PLAY_LOAD_SQL = BASE_CTES + """,
spans AS (
  SELECT key, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e,
    unnest(range(CAST(floor(epoch_us(start_ts) / 3600000000.0) AS BIGINT),
                 CAST(floor((epoch_us(end_ts) - 1) / 3600000000.0) AS BIGINT) + 1)) AS h
  FROM sessions WHERE end_ts > start_ts)
SELECT make_timestamp(h * 3600000000) AS hour_start, count(*) AS sessions, count(DISTINCT key) AS players,
  CAST(sum(least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)) AS DOUBLE) / 1000000 AS played_s
FROM spans GROUP BY h"""

TITLE_SCORECARD_SQL = BASE_CTES + r""",
played AS (
  SELECT lower(regexp_replace(replace(titlename, '™', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS game,
    count(DISTINCT titleid) AS title_ids, count(*) AS sessions, count(DISTINCT key) AS players, sum(duration_s) AS played_s
  FROM sessions WHERE key <> 'unknown' GROUP BY 1),
earned AS (
  SELECT lower(regexp_replace(replace(contentname, '™', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS game,
    count(*) AS achievements, count(DISTINCT gamertag) AS achievers, sum(gamerscore) AS score
  FROM known GROUP BY 1)
SELECT coalesce(p.game, e.game) AS game, coalesce(title_ids, 0) AS title_ids, coalesce(sessions, 0) AS sessions,
  coalesce(players, 0) AS players, CAST(coalesce(played_s, 0) AS BIGINT) AS played_s, coalesce(achievements, 0) AS achievements,
  coalesce(achievers, 0) AS achievers, CAST(coalesce(score, 0) AS BIGINT) AS score,
  CASE WHEN coalesce(played_s, 0) > 0 THEN 3600 * coalesce(score, 0) / played_s END AS score_per_hour
FROM played p FULL JOIN earned e ON e.game = p.game
WHERE coalesce(p.game, e.game) <> ''"""
