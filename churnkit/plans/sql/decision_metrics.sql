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
SELECT run_id, model_name, tp, fp, fn, tn,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + fp)::DOUBLE / (tp + fp + fn + tn) END AS flagged_share
FROM cnt
