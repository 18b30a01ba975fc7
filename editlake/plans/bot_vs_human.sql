-- The same measures for human and bot editing.
SELECT 'Human' AS editor_type, count(DISTINCT "user") AS total_editors, count(*) AS total_edits,
       round(CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT "user"), 0) * 100) / 100 + 0.0 AS avg_edits_per_editor,
       count(DISTINCT title) AS total_articles_touched,
       round(avg(byte_delta) * 100) / 100 + 0.0 AS avg_byte_delta,
       count(*) FILTER (WHERE is_minor = TRUE) AS total_minor_edits,
       round(count(*) FILTER (WHERE is_minor = TRUE) * 100.0 / NULLIF(count(*), 0) * 100) / 100 + 0.0 AS minor_edit_pct
FROM human_edits
UNION ALL
SELECT 'Bot', count(DISTINCT "user"), count(*),
       round(CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT "user"), 0) * 100) / 100 + 0.0,
       count(DISTINCT title),
       round(avg(byte_delta) * 100) / 100 + 0.0,
       count(*) FILTER (WHERE is_minor = TRUE),
       round(count(*) FILTER (WHERE is_minor = TRUE) * 100.0 / NULLIF(count(*), 0) * 100) / 100 + 0.0
FROM bot_edits
