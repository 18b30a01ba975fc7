-- Human and bot edits per event date and the bot share.
WITH t AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, 1 AS h, 0 AS b
  FROM human_edits WHERE event_timestamp IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE), 0, 1
  FROM bot_edits WHERE event_timestamp IS NOT NULL
)
SELECT event_date, CAST(sum(h) AS BIGINT) AS human_edits, CAST(sum(b) AS BIGINT) AS bot_edits,
       round(sum(b) * 100.0 / count(*) * 100) / 100 + 0.0 AS bot_pct
FROM t
GROUP BY event_date
ORDER BY event_date
