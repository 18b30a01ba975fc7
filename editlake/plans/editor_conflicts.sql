-- Pairs of editors who undo each other's article edits.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn
  FROM (SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM human_edits UNION ALL SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM history_edits)
), e AS (
  SELECT * FROM latest WHERE rn = 1 AND namespace = 0 AND event_timestamp IS NOT NULL
), u AS (
  SELECT title, event_timestamp, byte_delta, "user", lag(byte_delta) OVER w AS delta_before, lag("user") OVER w AS user_before
  FROM e
  WINDOW w AS (PARTITION BY title ORDER BY event_timestamp, revision_id NULLS FIRST, event_id NULLS FIRST)
)
SELECT least("user", user_before) AS editor_a, greatest("user", user_before) AS editor_b,
       count(*) FILTER ("user" < user_before) AS a_undid_b, count(*) FILTER ("user" > user_before) AS b_undid_a,
       count(DISTINCT title) AS articles, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM u WHERE byte_delta <> 0 AND byte_delta = -delta_before AND "user" <> user_before
GROUP BY ALL
