WITH u AS (
  SELECT 'Gender' AS column_name, Gender AS value FROM subscribers
  UNION ALL SELECT 'Contract', Contract FROM subscribers
  UNION ALL SELECT 'State', State FROM subscribers
  UNION ALL SELECT 'Internet_Type', Internet_Type FROM subscribers
)
SELECT column_name, value, count(*) AS total_count,
  count(*) * 100.0 / (SELECT count(*) FROM subscribers) AS percentage
FROM u GROUP BY column_name, value
