-- Hourly edits with a rolling total and mean over this and the five previous busy hours.
WITH h AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS edits_in_hour
  FROM human_edits WHERE event_timestamp IS NOT NULL GROUP BY 1
), r AS (
  SELECT hour_bucket, edits_in_hour,
         CAST(sum(edits_in_hour) OVER (ORDER BY hour_bucket ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS rolling_6hr_total,
         round(avg(edits_in_hour) OVER (ORDER BY hour_bucket ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * 100) / 100
           + 0.0 AS rolling_6hr_avg
  FROM h
)
SELECT * FROM r ORDER BY hour_bucket DESC LIMIT 48
