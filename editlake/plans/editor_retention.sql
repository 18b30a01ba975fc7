-- Registered editors per ISO week and how many of them return from the week before.
WITH a AS (
  SELECT DISTINCT "user", CAST(date_trunc('week', timezone('UTC', event_timestamp)) AS DATE) AS week_start
  FROM human_edits
  WHERE "user" IS NOT NULL AND NOT user_is_anon AND event_timestamp IS NOT NULL
)
SELECT a.week_start, count(*) AS active_editors, count(b."user") AS returning_editors
FROM a LEFT JOIN a b ON b."user" = a."user" AND b.week_start = a.week_start - 7
GROUP BY a.week_start
ORDER BY a.week_start
