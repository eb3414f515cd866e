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
SELECT run_id, model_name, 1 AS actual, 1 AS predicted, tp AS count FROM cnt
UNION ALL SELECT run_id, model_name, 0, 1, fp FROM cnt
UNION ALL SELECT run_id, model_name, 1, 0, fn FROM cnt
UNION ALL SELECT run_id, model_name, 0, 0, tn FROM cnt
