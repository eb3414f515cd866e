WITH h AS (
  SELECT DISTINCT * FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN actual_status = 'Churned' THEN 1 ELSE 0 END AS label FROM h
)
SELECT run_id, model_name, avg((score - label) * (score - label)) AS brier FROM r GROUP BY ALL
