-- The 24 hours in which each article was edited most.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn
  FROM (SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM human_edits UNION ALL SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start" FROM history_edits)
), e AS (
  SELECT * FROM latest WHERE rn = 1 AND namespace = 0 AND event_timestamp IS NOT NULL
), s AS (
  SELECT title, event_timestamp AS peak_start, count(*) OVER (PARTITION BY title) AS total_edits,
         count(*) OVER (PARTITION BY title ORDER BY event_timestamp
                        RANGE BETWEEN CURRENT ROW AND INTERVAL '86399.999999 seconds' FOLLOWING) AS peak_edits
  FROM e
), p AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY peak_edits DESC, peak_start) AS place FROM s
)
SELECT p.title, p.total_edits, p.peak_start, p.peak_edits, count(DISTINCT e."user") AS peak_editors,
       CAST(sum(abs(coalesce(e.byte_delta, 0))) AS BIGINT) AS peak_churn
FROM p JOIN e ON e.title IS NOT DISTINCT FROM p.title
  AND e.event_timestamp >= p.peak_start AND e.event_timestamp < p.peak_start + INTERVAL 24 HOURS
WHERE p.place = 1 AND p.total_edits >= 3
GROUP BY ALL
