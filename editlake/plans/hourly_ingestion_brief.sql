-- Load volume and edit mix of the 24 newest load windows, mean to one decimal.
SELECT window_start,
       count(*) AS events_ingested,
       count(*) FILTER (WHERE user_is_anon = TRUE) AS anon_edits,
       count(*) FILTER (WHERE user_is_anon = FALSE) AS registered_edits,
       count(*) FILTER (WHERE is_minor = TRUE) AS minor_edits,
       round(avg(byte_delta) * 10) / 10 + 0.0 AS avg_byte_delta
FROM human_edits
WHERE window_start IS NOT NULL
GROUP BY window_start
ORDER BY window_start DESC
LIMIT 24
