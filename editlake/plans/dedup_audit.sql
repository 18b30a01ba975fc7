-- Repeated event ids per edit table.
WITH h AS (SELECT event_id, count(*) AS n FROM human_edits GROUP BY event_id),
     b AS (SELECT event_id, count(*) AS n FROM bot_edits GROUP BY event_id)
SELECT 'human_edits' AS table_name, count(*) AS total_rows, count(event_id) AS unique_event_ids,
       max(n) AS max_duplicates, count(*) FILTER (WHERE n > 1) AS events_with_duplicates FROM h
UNION ALL
SELECT 'bot_edits', count(*), count(event_id), max(n), count(*) FILTER (WHERE n > 1) FROM b
