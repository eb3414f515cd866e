WITH h AS (
  SELECT DISTINCT * FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN actual_status = 'Churned' THEN 1 ELSE 0 END AS label FROM h
), g AS (
  SELECT k, k / 100 AS threshold FROM range(1, 100) t(k)
), m AS (
  SELECT DISTINCT run_id, model_name FROM r
), c AS (
  SELECT m.run_id, m.model_name, g.threshold,
    (SELECT count(*) FROM r WHERE r.run_id = m.run_id AND r.model_name = m.model_name) AS n,
    (SELECT sum(label) FROM r WHERE r.run_id = m.run_id AND r.model_name = m.model_name) AS p,
    (SELECT count(*) FROM r WHERE r.run_id = m.run_id AND r.model_name = m.model_name AND r.score >= g.threshold) AS flagged,
    (SELECT count(*) FROM r WHERE r.run_id = m.run_id AND r.model_name = m.model_name AND r.score >= g.threshold AND label = 1) AS caught
  FROM m, g
), curve AS (
  SELECT c.run_id, model_name, threshold,
    (flagged * t.intervention_cost + (p - caught) * t.missed_churner_cost)::DOUBLE AS expected_cost,
    flagged::DOUBLE / n AS flagged_share,
    CASE WHEN p = 0 THEN 0.0 ELSE caught::DOUBLE / p END AS recall,
    flagged, caught, n, p, t.intervention_cost, t.missed_churner_cost, t.cost_ratios
  FROM c JOIN training_runs t ON t.run_id = c.run_id
), opt AS (
  SELECT run_id, model_name, threshold, expected_cost, flagged_share, recall, flagged, caught, n, p
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model_name ORDER BY expected_cost, threshold) AS rn FROM curve)
  WHERE rn = 1
)
SELECT run_id, model_name, threshold, expected_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY expected_cost, model_name) AS w
  FROM opt WHERE model_name <> 'gradient_boosting_calibrated'
) WHERE w = 1
