-- Size and first/last load time of each table.
SELECT 'human_edits' AS table_name, count(*) AS total_rows, max(ingested_at) AS last_ingested,
       min(ingested_at) AS first_ingested, count(DISTINCT CAST(timezone('UTC', ingested_at) AS DATE)) AS days_loaded
FROM human_edits
UNION ALL
SELECT 'bot_edits', count(*), max(ingested_at), min(ingested_at),
       count(DISTINCT CAST(timezone('UTC', ingested_at) AS DATE))
FROM bot_edits
UNION ALL
SELECT 'dead_letters', count(*), max(ingested_at), min(ingested_at),
       count(DISTINCT CAST(timezone('UTC', ingested_at) AS DATE))
FROM dead_letters
