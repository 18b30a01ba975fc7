-- Hours inside the loaded span with no loaded edits, and raw rows waiting for each.
WITH loaded AS (
  SELECT DISTINCT window_start FROM (SELECT window_start FROM human_edits UNION ALL SELECT window_start FROM bot_edits)
  WHERE window_start IS NOT NULL
), span AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM loaded),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS window_start FROM span WHERE lo IS NOT NULL),
waiting AS (SELECT window_start, count(*) AS raw_rows FROM raw_changes GROUP BY window_start)
SELECT hours.window_start, coalesce(waiting.raw_rows, 0) AS raw_rows
FROM hours
LEFT JOIN waiting ON hours.window_start = waiting.window_start
WHERE hours.window_start NOT IN (SELECT window_start FROM loaded)
ORDER BY 1
