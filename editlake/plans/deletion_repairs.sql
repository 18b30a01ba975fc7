-- Large deletions with the first later edit that puts back as much.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn
  FROM (SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM human_edits UNION ALL SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM history_edits UNION ALL SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM bot_edits)
), e AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY event_timestamp, revision_id NULLS FIRST, event_id NULLS FIRST) AS place FROM latest WHERE rn = 1 AND event_timestamp IS NOT NULL
), p AS (
  SELECT d.event_id, d.title, d."user", d.byte_delta, d.event_timestamp AS deleted_at, r.event_timestamp AS repaired_at, r."user" AS repaired_by,
         row_number() OVER (PARTITION BY d.title, d.place ORDER BY r.place) AS nth
  FROM e d LEFT JOIN e r ON r.title = d.title AND r.byte_delta = -d.byte_delta AND r.place > d.place
  WHERE d.byte_delta < -500
)
SELECT event_id, title, "user", byte_delta, deleted_at, repaired_at, repaired_by,
       floor(epoch_us(repaired_at - deleted_at) / 60000000)::BIGINT AS minutes_open
FROM p WHERE nth = 1
