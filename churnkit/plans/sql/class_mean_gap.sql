WITH m AS (
  SELECT avg(CASE WHEN Customer_Status = 'Churned' THEN Tenure_in_Months END) AS mean_tenure_churned,
    avg(CASE WHEN Customer_Status = 'Stayed' THEN Tenure_in_Months END) AS mean_tenure_stayed,
    avg(CASE WHEN Customer_Status = 'Churned' THEN Total_Revenue END) AS mean_revenue_churned,
    avg(CASE WHEN Customer_Status = 'Stayed' THEN Total_Revenue END) AS mean_revenue_stayed
  FROM subscribers
)
SELECT *, abs(mean_tenure_churned / NULLIF(mean_tenure_stayed, 0) - mean_revenue_churned / NULLIF(mean_revenue_stayed, 0)) < 0.10
  AS revenue_gap_explained_by_tenure FROM m
