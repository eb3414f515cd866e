WITH b AS (
  SELECT * FROM scorer_bundles ORDER BY created_at DESC, bundle_id DESC LIMIT 1
), t AS (
  SELECT DISTINCT st.* FROM scorer_terms st JOIN b ON st.bundle_id = b.bundle_id
), r AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data, COALESCE(Churn_Category, 'Others') AS Churn_Category, COALESCE(Churn_Reason, 'Others') AS Churn_Reason) FROM subscribers WHERE Customer_Status = 'Joined' AND Age IS NOT NULL AND Number_of_Referrals IS NOT NULL AND Tenure_in_Months IS NOT NULL AND Monthly_Charge IS NOT NULL AND Total_Charges IS NOT NULL AND Total_Refunds IS NOT NULL AND Total_Extra_Data_Charges IS NOT NULL AND Total_Long_Distance_Charges IS NOT NULL AND Total_Revenue IS NOT NULL)
), un AS (
  UNPIVOT (SELECT rid, Age::DOUBLE AS Age, Number_of_Referrals::DOUBLE AS Number_of_Referrals, Tenure_in_Months::DOUBLE AS Tenure_in_Months, Monthly_Charge::DOUBLE AS Monthly_Charge, Total_Charges::DOUBLE AS Total_Charges, Total_Refunds::DOUBLE AS Total_Refunds, Total_Extra_Data_Charges::DOUBLE AS Total_Extra_Data_Charges, Total_Long_Distance_Charges::DOUBLE AS Total_Long_Distance_Charges, Total_Revenue::DOUBLE AS Total_Revenue FROM r) ON Age, Number_of_Referrals, Tenure_in_Months, Monthly_Charge, Total_Charges, Total_Refunds, Total_Extra_Data_Charges, Total_Long_Distance_Charges, Total_Revenue INTO NAME feature VALUE x
), num AS (
  SELECT un.rid, sum(t.weight * (un.x - t.center) / t.scale) AS s
  FROM un JOIN t ON t.feature = un.feature AND t.level IS NULL GROUP BY un.rid
), uc AS (
  UNPIVOT (SELECT rid, Gender, Married, State, Value_Deal, Phone_Service, Multiple_Lines, Internet_Service, Internet_Type, Online_Security, Online_Backup, Device_Protection_Plan, Premium_Support, Streaming_TV, Streaming_Movies, Streaming_Music, Unlimited_Data, Contract, Paperless_Billing, Payment_Method FROM r) ON Gender, Married, State, Value_Deal, Phone_Service, Multiple_Lines, Internet_Service, Internet_Type, Online_Security, Online_Backup, Device_Protection_Plan, Premium_Support, Streaming_TV, Streaming_Movies, Streaming_Music, Unlimited_Data, Contract, Paperless_Billing, Payment_Method INTO NAME feature VALUE v
), cat AS (
  SELECT uc.rid, sum(t.weight) AS s FROM uc JOIN t ON t.feature = uc.feature AND t.level = uc.v GROUP BY uc.rid
), p AS (
  SELECT r.*, 1.0 / (1.0 + exp(-(b.intercept + COALESCE(num.s, 0.0) + COALESCE(cat.s, 0.0)))) AS churn_probability,
    b.threshold, b.model_name
  FROM r CROSS JOIN b LEFT JOIN num ON num.rid = r.rid LEFT JOIN cat ON cat.rid = r.rid
)
SELECT * EXCLUDE (rid, churn_probability, threshold, model_name), 'Churned' AS Customer_Status_Predicted, churn_probability
FROM p WHERE churn_probability >= threshold
