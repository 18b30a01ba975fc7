-- One row of headline figures for the human table.
SELECT count(*) AS total_human_edits, count(DISTINCT "user") AS unique_human_editors,
       count(DISTINCT title) AS unique_articles_touched,
       count(*) FILTER (WHERE user_is_anon = TRUE) AS anonymous_edits,
       round(count(*) FILTER (WHERE user_is_anon = TRUE) * 100.0 / NULLIF(count(*), 0) * 10) / 10 + 0.0 AS anon_pct,
       count(*) FILTER (WHERE is_minor = TRUE) AS minor_edits,
       round(count(*) FILTER (WHERE is_minor = TRUE) * 100.0 / NULLIF(count(*), 0) * 10) / 10 + 0.0 AS minor_pct,
       round(avg(byte_delta) * 10) / 10 + 0.0 AS avg_byte_delta,
       max(abs(byte_delta)) AS largest_single_edit
FROM human_edits
