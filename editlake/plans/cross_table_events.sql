-- Event ids present in both edit tables.
WITH h AS (SELECT event_id, count(*) AS human_rows, list_sort(list_distinct(list("user"))) AS human_users
           FROM human_edits WHERE event_id IS NOT NULL GROUP BY event_id),
     b AS (SELECT event_id, count(*) AS bot_rows, list_sort(list_distinct(list("user"))) AS bot_users
           FROM bot_edits WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT h.event_id, human_rows, bot_rows, human_users, bot_users
FROM h JOIN b ON h.event_id = b.event_id
ORDER BY h.event_id
