WITH a AS (
  SELECT count(*) AS n_rows_raw,
    count_if(Customer_Status IN ('Churned','Stayed')) AS n_rows_modelling,
    count_if(Customer_Status = 'Joined') AS n_rows_scoring,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT Customer_ID FROM subscribers)) AS duplicate_customer_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS exact_duplicate_rows,
    avg(CASE WHEN Customer_Status = 'Churned' THEN 1.0 WHEN Customer_Status = 'Stayed' THEN 0.0 END) AS churn_rate,
    avg(CASE WHEN Customer_Status = 'Churned' THEN (Churn_Category IS NOT NULL)::DOUBLE END) AS churn_category_nonnull_when_churned,
    avg(CASE WHEN Customer_Status = 'Stayed' THEN (Churn_Category IS NOT NULL)::DOUBLE END) AS churn_category_nonnull_when_stayed,
    avg(CASE WHEN Customer_Status = 'Churned' THEN (Churn_Reason IS NOT NULL)::DOUBLE END) AS churn_reason_nonnull_when_churned,
    avg(CASE WHEN Customer_Status = 'Stayed' THEN (Churn_Reason IS NOT NULL)::DOUBLE END) AS churn_reason_nonnull_when_stayed,
    count_if(Customer_Status IN ('Churned','Stayed') AND Internet_Type IS NULL AND Online_Security IS NULL
      AND Online_Backup IS NULL AND Device_Protection_Plan IS NULL AND Premium_Support IS NULL AND Streaming_TV IS NULL
      AND Streaming_Movies IS NULL AND Streaming_Music IS NULL AND Unlimited_Data IS NULL) AS internet_block_null_rows,
    count_if(Customer_Status IN ('Churned','Stayed') AND Value_Deal IS NULL) AS value_deal_null_rows,
    avg(CASE WHEN Customer_Status = 'Churned' THEN Tenure_in_Months END) AS mean_tenure_churned,
    avg(CASE WHEN Customer_Status = 'Stayed' THEN Tenure_in_Months END) AS mean_tenure_stayed,
    avg(CASE WHEN Customer_Status = 'Churned' THEN Total_Revenue END) AS mean_revenue_churned,
    avg(CASE WHEN Customer_Status = 'Stayed' THEN Total_Revenue END) AS mean_revenue_stayed
  FROM subscribers
)
SELECT n_rows_raw, n_rows_modelling, n_rows_scoring, duplicate_customer_ids, exact_duplicate_rows, churn_rate,
  1 - churn_rate AS majority_class_accuracy, churn_category_nonnull_when_churned, churn_category_nonnull_when_stayed,
  churn_reason_nonnull_when_churned, churn_reason_nonnull_when_stayed, internet_block_null_rows, value_deal_null_rows,
  mean_tenure_churned, mean_tenure_stayed, mean_revenue_churned, mean_revenue_stayed,
  abs(mean_tenure_churned / NULLIF(mean_tenure_stayed, 0) - mean_revenue_churned / NULLIF(mean_revenue_stayed, 0)) < 0.10
    AS revenue_gap_explained_by_tenure
FROM a
