SELECT Contract AS segment, count(*) AS customers,
  count_if(Customer_Status = 'Churned') AS churned,
  100.0 * count_if(Customer_Status = 'Churned') / count(*) AS churn_rate_pct
FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') GROUP BY Contract
