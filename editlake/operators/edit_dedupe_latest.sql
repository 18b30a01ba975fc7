-- One latest-loaded row per event id in each edit table.
SELECT 'human_edits' AS table_name, * FROM (
  SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start"
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn FROM human_edits)
  WHERE rn = 1
)
UNION ALL
SELECT 'bot_edits' AS table_name, * FROM (
  SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start"
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn FROM bot_edits)
  WHERE rn = 1
)
