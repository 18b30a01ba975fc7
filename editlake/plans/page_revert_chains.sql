-- Chains of edits of an article that undo each other's size change.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn
  FROM (SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM human_edits UNION ALL SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM history_edits)
), e AS (
  SELECT * FROM latest WHERE rn = 1 AND namespace = 0 AND event_timestamp IS NOT NULL
), u AS (
  SELECT *, CASE WHEN byte_delta <> 0 AND byte_delta = -lag(byte_delta) OVER w THEN 0 ELSE 1 END AS fresh
  FROM e
  WINDOW w AS (PARTITION BY title ORDER BY event_timestamp, revision_id NULLS FIRST, event_id NULLS FIRST)
), r AS (
  SELECT *, sum(fresh) OVER (PARTITION BY title ORDER BY event_timestamp, revision_id NULLS FIRST, event_id NULLS FIRST) AS run
  FROM u
), c AS (
  SELECT title, run, count(*) AS edits, count(DISTINCT "user") AS editors, max(abs(byte_delta)) AS bytes,
         min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at
  FROM r GROUP BY title, run HAVING count(*) > 1
)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY run) AS chain_no, edits, editors, bytes, started_at, ended_at
FROM c
