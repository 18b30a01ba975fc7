-- Human and bot measures on tables reduced to one latest row per event.
WITH human_edits_latest AS (
  SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start"
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn FROM human_edits)
  WHERE rn = 1
),
bot_edits_latest AS (
  SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start"
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn FROM bot_edits)
  WHERE rn = 1
)
SELECT 'Human' AS editor_type, count(DISTINCT "user") AS total_editors, count(*) AS total_edits,
       round(CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT "user"), 0) * 100) / 100 + 0.0 AS avg_edits_per_editor,
       count(DISTINCT title) AS total_articles_touched,
       round(avg(byte_delta) * 100) / 100 + 0.0 AS avg_byte_delta,
       count(*) FILTER (WHERE is_minor = TRUE) AS total_minor_edits,
       round(count(*) FILTER (WHERE is_minor = TRUE) * 100.0 / NULLIF(count(*), 0) * 100) / 100 + 0.0 AS minor_edit_pct
FROM human_edits_latest
UNION ALL
SELECT 'Bot', count(DISTINCT "user"), count(*),
       round(CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT "user"), 0) * 100) / 100 + 0.0,
       count(DISTINCT title),
       round(avg(byte_delta) * 100) / 100 + 0.0,
       count(*) FILTER (WHERE is_minor = TRUE),
       round(count(*) FILTER (WHERE is_minor = TRUE) * 100.0 / NULLIF(count(*), 0) * 100) / 100 + 0.0
FROM bot_edits_latest
