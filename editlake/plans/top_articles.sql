-- The 20 most edited article titles.
SELECT title, count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
       CAST(sum(abs(byte_delta)) AS BIGINT) AS total_churn,
       round(avg(byte_delta) * 10) / 10 + 0.0 AS avg_byte_delta,
       count(*) FILTER (WHERE byte_delta < 0) AS deletion_edits,
       count(*) FILTER (WHERE byte_delta > 0) AS addition_edits
FROM human_edits
WHERE namespace = 0
GROUP BY title
ORDER BY total_edits DESC, title
LIMIT 20
