WITH h AS (
  SELECT DISTINCT * FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN actual_status = 'Churned' THEN 1 ELSE 0 END AS label FROM h
), cnt AS (
  SELECT run_id, model_name,
    count_if(score >= 0.5 AND label = 1) AS tp, count_if(score >= 0.5 AND label = 0) AS fp,
    count_if(score < 0.5 AND label = 1) AS fn, count_if(score < 0.5 AND label = 0) AS tn
  FROM r GROUP BY ALL
), pc AS (
  SELECT run_id, model_name, tp, fp, fn, tn, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0
  FROM cnt
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM pc
)
SELECT run_id, model_name, '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT run_id, model_name, '1', p1, r1, f1_1, tp + fn FROM f
UNION ALL SELECT run_id, model_name, 'accuracy', NULL, NULL, (tp + tn)::DOUBLE / n, n FROM f
UNION ALL SELECT run_id, model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT run_id, model_name, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n,
  (r0 * (tn + fp) + r1 * (tp + fn)) / n, (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n, n FROM f
