-- Hourly edits with a rolling total and mean over the true six clock hours ending at each hour.
WITH h AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS edits_in_hour
  FROM human_edits WHERE event_timestamp IS NOT NULL GROUP BY 1
), r AS (
  SELECT hour_bucket, edits_in_hour,
         CAST(sum(edits_in_hour) OVER w AS BIGINT) AS rolling_6hr_total,
         round(CAST(sum(edits_in_hour) OVER w AS DOUBLE) / count(*) OVER w * 100) / 100 + 0.0 AS rolling_6hr_avg
  FROM h
  WINDOW w AS (ORDER BY hour_bucket RANGE BETWEEN INTERVAL 5 HOUR PRECEDING AND CURRENT ROW)
)
SELECT * FROM r ORDER BY hour_bucket DESC LIMIT 48
