(WITH l AS (
  SELECT CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END AS y, COALESCE(FALSE, FALSE) AS f
  FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
), c AS (
  SELECT count_if(f AND y = 1) AS tp, count_if(f AND y = 0) AS fp,
         count_if(NOT f AND y = 1) AS fn, count_if(NOT f AND y = 0) AS tn FROM l
)
SELECT 'majority_class' AS name,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + fp)::DOUBLE / (tp + fp + fn + tn) END AS flagged_share
FROM c)
UNION ALL
(WITH l AS (
  SELECT CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END AS y, COALESCE(TRUE, FALSE) AS f
  FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
), c AS (
  SELECT count_if(f AND y = 1) AS tp, count_if(f AND y = 0) AS fp,
         count_if(NOT f AND y = 1) AS fn, count_if(NOT f AND y = 0) AS tn FROM l
)
SELECT 'flag_everyone' AS name,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + fp)::DOUBLE / (tp + fp + fn + tn) END AS flagged_share
FROM c)
UNION ALL
(WITH l AS (
  SELECT CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END AS y, COALESCE(Contract = 'Month-to-Month', FALSE) AS f
  FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
), c AS (
  SELECT count_if(f AND y = 1) AS tp, count_if(f AND y = 0) AS fp,
         count_if(NOT f AND y = 1) AS fn, count_if(NOT f AND y = 0) AS tn FROM l
)
SELECT 'rule_month_to_month' AS name,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + fp)::DOUBLE / (tp + fp + fn + tn) END AS flagged_share
FROM c)
UNION ALL
(WITH l AS (
  SELECT CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END AS y, COALESCE(Tenure_in_Months < 6, FALSE) AS f
  FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
), c AS (
  SELECT count_if(f AND y = 1) AS tp, count_if(f AND y = 0) AS fp,
         count_if(NOT f AND y = 1) AS fn, count_if(NOT f AND y = 0) AS tn FROM l
)
SELECT 'rule_tenure_lt_6m' AS name,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + fp)::DOUBLE / (tp + fp + fn + tn) END AS flagged_share
FROM c)
