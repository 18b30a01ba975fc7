-- Dead-letter errors by frequency.
SELECT error, count(*) AS occurrences, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       round(count(*) * 100.0 / sum(count(*)) OVER () * 100) / 100 + 0.0 AS pct_of_errors
FROM dead_letters
GROUP BY error
ORDER BY occurrences DESC, error NULLS LAST
