-- Rows beyond one per distinct event id, per edit table.
SELECT 'human_edits' AS table_name, count(*) AS total_rows, count(DISTINCT event_id) AS unique_event_ids,
       count(*) - count(DISTINCT event_id) AS duplicate_rows,
       round((count(*) - count(DISTINCT event_id)) * 100.0 / NULLIF(count(*), 0) * 10000) / 10000 + 0.0 AS duplicate_pct
FROM human_edits
UNION ALL
SELECT 'bot_edits', count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id),
       round((count(*) - count(DISTINCT event_id)) * 100.0 / NULLIF(count(*), 0) * 10000) / 10000 + 0.0
FROM bot_edits
