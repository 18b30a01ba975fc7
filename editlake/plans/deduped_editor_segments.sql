-- Editor ranking on the human table reduced to one latest row per event.
WITH human_edits_latest AS (
  SELECT "event_id", "revision_id", "wiki", "title", "normalized_title", "namespace", "event_type", "user", "user_is_anon", "byte_delta", "is_minor", "comment", "server_name", "event_timestamp", "publisher_ts", "ingested_at", "window_start"
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, window_start DESC NULLS LAST, revision_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, "event_id" DESC NULLS LAST, "revision_id" DESC NULLS LAST, "wiki" DESC NULLS LAST, "title" DESC NULLS LAST, "normalized_title" DESC NULLS LAST, "namespace" DESC NULLS LAST, "event_type" DESC NULLS LAST, "user" DESC NULLS LAST, "user_is_anon" DESC NULLS LAST, "byte_delta" DESC NULLS LAST, "is_minor" DESC NULLS LAST, "comment" DESC NULLS LAST, "server_name" DESC NULLS LAST, "event_timestamp" DESC NULLS LAST, "publisher_ts" DESC NULLS LAST, "ingested_at" DESC NULLS LAST, "window_start" DESC NULLS LAST) AS rn FROM human_edits)
  WHERE rn = 1
),
editors AS (
  SELECT "user",
         count(*) AS total_edits,
         count(DISTINCT title) AS unique_articles,
         CAST(sum(byte_delta) AS BIGINT) AS net_bytes_contributed,
         count(*) FILTER (WHERE is_minor = TRUE) AS minor_edits,
         count(*) FILTER (WHERE byte_delta < -1000) AS large_deletions,
         count(*) FILTER (WHERE byte_delta > 1000) AS large_additions
  FROM human_edits_latest
  WHERE "user" IS NOT NULL AND user_is_anon = FALSE
  GROUP BY "user"
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_edits DESC, "user") AS rank,
         ntile(4) OVER (ORDER BY total_edits DESC, "user") AS quartile
  FROM editors
)
SELECT CAST(rank AS BIGINT) AS rank, "user", total_edits, unique_articles, net_bytes_contributed, minor_edits,
       large_deletions, large_additions,
       CASE quartile WHEN 1 THEN 'Power Editor' WHEN 2 THEN 'Active Editor'
                     WHEN 3 THEN 'Casual Editor' ELSE 'Infrequent Editor' END AS editor_segment
FROM ranked
WHERE rank <= 50
ORDER BY rank
