-- Edits, editors, pages, mean change and share per namespace.
WITH g AS (
  SELECT namespace, count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
         count(DISTINCT title) AS unique_pages, round(avg(byte_delta) * 100) / 100 + 0.0 AS avg_byte_delta
  FROM human_edits
  GROUP BY namespace
)
SELECT namespace,
       CASE namespace WHEN 0 THEN 'Article' WHEN 1 THEN 'Talk' WHEN 2 THEN 'User' WHEN 3 THEN 'User Talk'
                      WHEN 4 THEN 'Project' WHEN 6 THEN 'File' WHEN 10 THEN 'Template' WHEN 14 THEN 'Category'
                      WHEN 100 THEN 'Portal' ELSE 'Other' END AS namespace_name,
       total_edits, unique_editors, unique_pages, avg_byte_delta,
       round(total_edits * 100.0 / sum(total_edits) OVER () * 100) / 100 + 0.0 AS pct_of_total
FROM g
ORDER BY total_edits DESC, namespace NULLS FIRST
