WITH h AS (
  SELECT DISTINCT * FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN actual_status = 'Churned' THEN 1 ELSE 0 END AS label FROM h
), cnt AS (
  SELECT run_id, model_name,
    count_if(score >= 0.5 AND label = 1) AS tp, count_if(score >= 0.5 AND label = 0) AS fp,
    count_if(score < 0.5 AND label = 1) AS fn, count_if(score < 0.5 AND label = 0) AS tn
  FROM r GROUP BY ALL
)
SELECT c.run_id, model_name, tp + fp AS contacted, fn AS missed,
  ((tp + fp) * t.intervention_cost + fn * t.missed_churner_cost)::DOUBLE AS expected_cost
FROM cnt c JOIN training_runs t ON t.run_id = c.run_id
