SELECT CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END::INTEGER AS label, count(*) AS rows,
  (SELECT count(*) FROM subscribers WHERE Customer_Status IN ('Churned','Stayed'))::DOUBLE / (2 * count(*)) AS weight
FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') GROUP BY 1
