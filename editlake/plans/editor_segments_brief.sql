-- The 20 most active registered editors, fewer columns.
WITH editors AS (
  SELECT "user",
         count(*) AS total_edits,
         count(DISTINCT title) AS unique_articles,
         CAST(sum(byte_delta) AS BIGINT) AS net_bytes,
         count(*) FILTER (WHERE is_minor = TRUE) AS minor_edits
  FROM human_edits
  WHERE "user" IS NOT NULL AND user_is_anon = FALSE
  GROUP BY "user"
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_edits DESC, "user") AS rank,
         ntile(4) OVER (ORDER BY total_edits DESC, "user") AS quartile
  FROM editors
)
SELECT CAST(rank AS BIGINT) AS rank, "user", total_edits, unique_articles, net_bytes, minor_edits,
       CASE quartile WHEN 1 THEN 'Power Editor' WHEN 2 THEN 'Active Editor'
                     WHEN 3 THEN 'Casual Editor' ELSE 'Infrequent Editor' END AS segment
FROM ranked
WHERE rank <= 20
ORDER BY rank
