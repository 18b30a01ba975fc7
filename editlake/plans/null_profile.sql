-- Nulls and empty values in the key columns of the human table.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
       count(*) FILTER (WHERE title IS NULL OR title = '') AS null_or_empty_title,
       count(*) FILTER (WHERE "user" IS NULL OR "user" = '') AS null_or_empty_user,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE ingested_at IS NULL) AS null_ingested_at,
       count(*) FILTER (WHERE byte_delta IS NULL) AS null_byte_delta,
       round(count(*) FILTER (WHERE user_is_anon = TRUE) * 100.0 / NULLIF(count(*), 0) * 100) / 100 + 0.0 AS anon_pct
FROM human_edits
