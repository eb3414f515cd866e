WITH u AS (
  SELECT DISTINCT 'Internet_Type' AS column_name, Internet_Type AS value FROM subscribers WHERE Internet_Type IS NOT NULL
  UNION ALL SELECT DISTINCT 'Payment_Method', Payment_Method FROM subscribers WHERE Payment_Method IS NOT NULL
  UNION ALL SELECT DISTINCT 'State', State FROM subscribers WHERE State IS NOT NULL
)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value)::INTEGER AS position FROM u
