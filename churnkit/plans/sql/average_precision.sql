WITH h AS (
  SELECT DISTINCT * FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN actual_status = 'Churned' THEN 1 ELSE 0 END AS label FROM h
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
)
SELECT run_id, model_name, pr_auc FROM ranks
