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
), rule AS (
  SELECT Customer_ID, bool_and(COALESCE(Contract = 'Month-to-Month', FALSE)) AS rule_flag
  FROM subscribers GROUP BY Customer_ID
), rr AS (
  SELECT r.*, COALESCE(rule.rule_flag, FALSE) AS rule_flag FROM r LEFT JOIN rule ON r.Customer_ID = rule.Customer_ID
), rc AS (
  SELECT run_id, count_if(rule_flag) AS flagged, count_if(rule_flag AND label = 1) AS caught, sum(label) AS p
  FROM rr WHERE model_name = 'gradient_boosting_calibrated' GROUP BY run_id
), mo AS (SELECT * FROM opt WHERE model_name = 'gradient_boosting_calibrated'
), s AS (
  SELECT m.run_id, 'contact_nobody' AS strategy, 0 AS contacted, 0 AS caught, m.p FROM mo m
  UNION ALL SELECT m.run_id, 'contact_everyone', m.n, m.p, m.p FROM mo m
  UNION ALL SELECT m.run_id, 'rule_month_to_month', rc.flagged, rc.caught, m.p FROM mo m JOIN rc USING (run_id)
  UNION ALL SELECT m.run_id, 'model', m.flagged, m.caught, m.p FROM mo m
), sc AS (
  SELECT s.*, (contacted * t.intervention_cost + (p - caught) * t.missed_churner_cost)::DOUBLE AS expected_cost
  FROM s JOIN training_runs t USING (run_id)
)
SELECT run_id, strategy, contacted, p - caught AS missed, expected_cost,
  CASE WHEN p = 0 THEN 0.0 ELSE caught::DOUBLE / p END AS recall,
  CASE WHEN contacted = 0 THEN 0.0 ELSE caught::DOUBLE / contacted END AS precision,
  (expected_cost - (SELECT expected_cost FROM sc s2 WHERE s2.run_id = sc.run_id AND s2.strategy = 'rule_month_to_month'))
    / NULLIF((SELECT expected_cost FROM sc s2 WHERE s2.run_id = sc.run_id AND s2.strategy = 'rule_month_to_month'), 0) AS change_vs_rule
FROM sc
