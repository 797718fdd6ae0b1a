"""Reference SQL (DuckDB dialect) for the upkeep of the logs, on top of the job CTEs in ``jobs_sql``.

Repair and erasure change the inputs of the jobs.  Their SQL states the chain of jobs twice: over the raw tables, and
over changed ones.
"""

from gamepulse.plans.jobs_sql import BASE_CTES, PUBLISHED_DATASET_COUNTS_SQL

ARCHIVE_MANIFEST_SQL = """
WITH rows AS (
  SELECT 'presence' AS source, kafka_partition, kafka_offset, timezone('UTC', record_ts) AS record_ts FROM presence_log
  UNION ALL SELECT 'achievement', kafka_partition, kafka_offset, timezone('UTC', record_ts) FROM achievement_log),
messages AS (
  SELECT source, kafka_partition, kafka_offset, CAST(any_value(record_ts) AS DATE) AS day, count(*) - 1 AS copies
  FROM rows GROUP BY source, kafka_partition, kafka_offset),
gaps AS (
  SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY source, kafka_partition ORDER BY kafka_offset) - 1 AS gap
  FROM messages)
SELECT source, day, kafka_partition, count(*) AS messages, CAST(sum(copies) AS BIGINT) AS redelivered,
  min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing
FROM gaps GROUP BY source, day, kafka_partition"""

_OVER_CHANGED_LOGS = (BASE_CTES.replace("FROM presence_log", "FROM changed_presence_log")
                      .replace("FROM achievement_log", "FROM changed_achievement_log"))

REPROCESSED_QUARANTINE_SQL = BASE_CTES + """,
changed_presence_log AS (
  SELECT l.kafka_partition, l.kafka_offset, l.record_ts, l.record_key,
    CASE WHEN d.reason IS NULL OR NOT json_valid(l.payload) OR json_type(l.payload) <> 'OBJECT' THEN l.payload
    ELSE CAST(json_merge_patch(l.payload,
      CASE WHEN coalesce(json_extract_string(l.payload, '$.userid'), '') = '' AND l.record_key <> ''
           THEN json_object('userid', l.record_key) ELSE '{}' END,
      CASE WHEN json_type(l.payload, '$.date') = 'VARCHAR' AND NOT json_extract_string(l.payload, '$.date') LIKE '%Z'
           THEN json_object('date', json_extract_string(l.payload, '$.date') || 'Z') ELSE '{}' END) AS VARCHAR) END AS payload
  FROM presence_log l JOIN pdec d USING (kafka_partition, kafka_offset)),
changed_achievement_log AS (
  SELECT l.kafka_partition, l.kafka_offset, l.record_ts, l.record_key,
    CASE WHEN d.reason = 'missing_gamertag' AND json_extract_string(l.payload, '$.gamertag') IS NULL AND l.record_key <> ''
         THEN CAST(json_merge_patch(l.payload, json_object('gamertag', l.record_key)) AS VARCHAR) ELSE l.payload END AS payload
  FROM achievement_log l JOIN adec d USING (kafka_partition, kafka_offset)),
events AS (""" + _OVER_CHANGED_LOGS + """
  SELECT d.kafka_partition, d.kafka_offset, e.key, CASE WHEN d.reason IS NOT NULL THEN 'rejected'
    WHEN m.event_ts < m.high_water_ts THEN 'stale' WHEN e.key IS NULL THEN 'incomplete' ELSE 'enriched' END AS outcome
  FROM pdec d LEFT JOIN marked m USING (kafka_partition, kafka_offset) LEFT JOIN enriched e USING (kafka_partition, kafka_offset)),
awards AS (""" + _OVER_CHANGED_LOGS + """
  SELECT d.kafka_partition, d.kafka_offset, k.gamertag AS key, CASE WHEN d.reason IS NOT NULL THEN 'rejected'
    WHEN k.gamertag IS NULL THEN 'unknown_player' ELSE 'known' END AS outcome
  FROM adec d LEFT JOIN known k USING (kafka_partition, kafka_offset))
SELECT 'presence' AS source, kafka_partition, kafka_offset, reason, outcome, events.key
FROM pdec JOIN events USING (kafka_partition, kafka_offset) WHERE reason IS NOT NULL
UNION ALL SELECT 'achievement', kafka_partition, kafka_offset, reason, outcome, key
FROM adec JOIN awards USING (kafka_partition, kafka_offset) WHERE reason IS NOT NULL"""

_ALL_TABLE_COUNTS = PUBLISHED_DATASET_COUNTS_SQL.removeprefix(BASE_CTES) + """
UNION ALL SELECT 'friend_list', count(*) FROM friends
UNION ALL SELECT 'presence_quarantine', count(*) FROM pdec WHERE reason IS NOT NULL
UNION ALL SELECT 'achievement_quarantine', count(*) FROM adec WHERE reason IS NOT NULL
UNION ALL SELECT 'presence_log', count(*) FROM presence_log
UNION ALL SELECT 'achievement_log', count(*) FROM achievement_log"""

_WITHOUT_ERASED_FRIENDS = _OVER_CHANGED_LOGS.replace(
    "WHERE json_type(people, '$[' || i || ']') = 'OBJECT')",
    "WHERE json_type(people, '$[' || i || ']') = 'OBJECT' "
    "AND coalesce(json_extract_string(people, '$[' || i || '].xuid') NOT LIKE '%7', true))")

ERASED_PLAYERS_SQL = BASE_CTES + r""",
gone AS (SELECT DISTINCT userid FROM friends WHERE userid LIKE '%7'),
gone_tags AS (SELECT DISTINCT lower(regexp_replace(gamertag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS tag
              FROM friends WHERE userid LIKE '%7' AND gamertag IS NOT NULL),
changed_presence_log AS (
  SELECT * FROM presence_log l
  WHERE NOT EXISTS (SELECT 1 FROM gone WHERE userid = l.record_key)
    AND NOT EXISTS (SELECT 1 FROM valid v JOIN gone USING (userid)
                    WHERE v.kafka_partition = l.kafka_partition AND v.kafka_offset = l.kafka_offset)),
changed_achievement_log AS (
  SELECT * FROM achievement_log l
  WHERE NOT EXISTS (SELECT 1 FROM gone_tags WHERE tag = lower(regexp_replace(l.record_key, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM achievements a JOIN gone_tags
                      ON tag = lower(regexp_replace(a.gamertag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                    WHERE a.kafka_partition = l.kafka_partition AND a.kafka_offset = l.kafka_offset)),
before AS (""" + _ALL_TABLE_COUNTS + """),
after AS (""" + _WITHOUT_ERASED_FRIENDS + (
    _ALL_TABLE_COUNTS.replace("FROM presence_log", "FROM changed_presence_log")
    .replace("FROM achievement_log", "FROM changed_achievement_log")) + """)
SELECT dataset, before.rows AS rows_before, after.rows AS rows_after FROM before JOIN after USING (dataset)"""
