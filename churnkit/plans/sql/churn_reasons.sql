SELECT COALESCE(Churn_Category, 'Others') AS Churn_Category, COALESCE(Churn_Reason, 'Others') AS Churn_Reason,
  count(*) AS customers,
  100.0 * count(*) / (SELECT count(*) FROM subscribers WHERE Customer_Status = 'Churned') AS pct_of_churners
FROM subscribers WHERE Customer_Status = 'Churned' GROUP BY ALL
