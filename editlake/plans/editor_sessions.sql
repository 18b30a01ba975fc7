-- Sessions of registered editors, an hour or less between one edit and the next.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn
  FROM (SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM human_edits UNION ALL SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM history_edits)
), e AS (
  SELECT * FROM latest WHERE rn = 1 AND "user" IS NOT NULL AND NOT user_is_anon AND event_timestamp IS NOT NULL
), u AS (
  SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY "user" ORDER BY event_timestamp) <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
  FROM e
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY event_timestamp) AS session FROM u
)
SELECT "user", min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS edits, count(DISTINCT title) AS pages,
       sum(abs(coalesce(byte_delta, 0)))::BIGINT AS bytes_touched
FROM n GROUP BY "user", session
