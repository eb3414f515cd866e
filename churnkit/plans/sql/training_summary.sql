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
), sens AS (
  SELECT run_id, model_name, ratio AS cost_ratio, threshold AS optimal_threshold, flagged_share, recall
  FROM (
    SELECT c.*, x.ratio,
      row_number() OVER (PARTITION BY run_id, model_name, x.ratio
                         ORDER BY flagged * intervention_cost + (p - caught) * intervention_cost * x.ratio, threshold) AS rn
    FROM curve c, (SELECT DISTINCT run_id AS rid, unnest(cost_ratios) AS ratio FROM training_runs) x
    WHERE x.rid = c.run_id
  ) WHERE rn = 1
), pairs AS (
  SELECT a.run_id, a.model_name,
    sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins,
    count(*) AS npairs
  FROM r a JOIN r b ON a.run_id = b.run_id AND a.model_name = b.model_name AND a.label = 1 AND b.label = 0
  GROUP BY ALL
), d AS (
  SELECT run_id, model_name, score, sum(label) AS pos, count(*) - sum(label) AS neg FROM r GROUP BY ALL
), ap AS (
  SELECT d1.run_id, d1.model_name,
    sum(d1.pos * (SELECT sum(d2.pos) FROM d d2 WHERE d2.run_id = d1.run_id AND d2.model_name = d1.model_name AND d2.score >= d1.score)::DOUBLE
        / (SELECT sum(d2.pos + d2.neg) FROM d d2 WHERE d2.run_id = d1.run_id AND d2.model_name = d1.model_name AND d2.score >= d1.score))
      / NULLIF(sum(d1.pos), 0) AS pr_auc
  FROM d d1 GROUP BY ALL
), grp AS (SELECT DISTINCT run_id, model_name FROM r
), ranks AS (
  SELECT grp.run_id, grp.model_name, pairs.wins / pairs.npairs AS roc_auc, ap.pr_auc
  FROM grp LEFT JOIN pairs USING (run_id, model_name) LEFT JOIN ap USING (run_id, model_name)
), brier AS (
  SELECT run_id, model_name, avg((score - label) * (score - label)) AS brier FROM r GROUP BY ALL
), opt AS (
  SELECT run_id, model_name, threshold, expected_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model_name ORDER BY expected_cost, threshold) AS rn FROM curve)
  WHERE rn = 1
), win AS (
  SELECT run_id, model_name AS winner, threshold AS winner_threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY expected_cost, model_name) AS w
    FROM opt WHERE model_name <> 'gradient_boosting_calibrated'
  ) WHERE w = 1
), cal AS (
  SELECT run_id, count(*) AS test_rows, avg(label) AS base_rate FROM r
  WHERE model_name = 'gradient_boosting_calibrated' GROUP BY run_id
), stab AS (
  SELECT run_id, stddev_samp(optimal_threshold) < 0.15 AS threshold_stable FROM sens
  WHERE model_name = 'gradient_boosting_calibrated' GROUP BY run_id
)
SELECT cal.run_id, cal.test_rows, cal.base_rate, win.winner, win.winner_threshold,
  opt.expected_cost AS calibrated_expected_cost, ranks.roc_auc AS calibrated_roc_auc, brier.brier AS calibrated_brier,
  stab.threshold_stable
FROM cal LEFT JOIN win USING (run_id)
LEFT JOIN opt ON opt.run_id = cal.run_id AND opt.model_name = 'gradient_boosting_calibrated'
LEFT JOIN ranks ON ranks.run_id = cal.run_id AND ranks.model_name = 'gradient_boosting_calibrated'
LEFT JOIN brier ON brier.run_id = cal.run_id AND brier.model_name = 'gradient_boosting_calibrated'
LEFT JOIN stab ON stab.run_id = cal.run_id
