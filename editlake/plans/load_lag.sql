-- How late after each load window closed its rows were loaded.
SELECT window_start, count(*) AS "rows", count(DISTINCT ingested_at) AS runs,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       CAST(floor((epoch_us(min(ingested_at)) - epoch_us(window_start) - 3600000000) / 60000000.0) AS BIGINT)
         AS first_lag_minutes,
       CAST(floor((epoch_us(max(ingested_at)) - epoch_us(window_start) - 3600000000) / 60000000.0) AS BIGINT)
         AS last_lag_minutes
FROM human_edits
WHERE window_start IS NOT NULL
GROUP BY window_start
ORDER BY window_start
