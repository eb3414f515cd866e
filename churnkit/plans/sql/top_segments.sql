SELECT row_number() OVER (ORDER BY churn_rate_pct DESC, customers DESC, State ASC NULLS LAST)::INTEGER AS rank,
  State, customers, churned, churn_rate_pct
FROM (
  SELECT State, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churned,
    100.0 * count_if(Customer_Status = 'Churned') / count(*) AS churn_rate_pct
  FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') GROUP BY State
)
ORDER BY churn_rate_pct DESC, customers DESC, State ASC NULLS LAST
LIMIT 5
