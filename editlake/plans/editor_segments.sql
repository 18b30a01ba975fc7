-- The 50 most active registered editors, quartiles taken over all editors.
WITH editors AS (
  SELECT "user",
         count(*) AS total_edits,
         count(DISTINCT title) AS unique_articles,
         CAST(sum(byte_delta) AS BIGINT) AS net_bytes_contributed,
         count(*) FILTER (WHERE is_minor = TRUE) AS minor_edits,
         count(*) FILTER (WHERE byte_delta < -1000) AS large_deletions,
         count(*) FILTER (WHERE byte_delta > 1000) AS large_additions
  FROM human_edits
  WHERE "user" IS NOT NULL AND user_is_anon = FALSE
  GROUP BY "user"
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_edits DESC, "user") AS rank,
         ntile(4) OVER (ORDER BY total_edits DESC, "user") AS quartile
  FROM editors
)
SELECT CAST(rank AS BIGINT) AS rank, "user", total_edits, unique_articles, net_bytes_contributed, minor_edits,
       large_deletions, large_additions,
       CASE quartile WHEN 1 THEN 'Power Editor' WHEN 2 THEN 'Active Editor'
                     WHEN 3 THEN 'Casual Editor' ELSE 'Infrequent Editor' END AS editor_segment
FROM ranked
WHERE rank <= 50
ORDER BY rank
