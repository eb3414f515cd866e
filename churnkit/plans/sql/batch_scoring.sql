WITH b AS (
  SELECT * FROM scorer_bundles ORDER BY created_at DESC, bundle_id DESC LIMIT 1
), t AS (
  SELECT DISTINCT st.* FROM scorer_terms st JOIN b ON st.bundle_id = b.bundle_id
), r AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM (SELECT *, list_sort(list_filter([CASE WHEN COALESCE(Age IS NULL OR Age < 18 OR Age > 120, TRUE) THEN 'Age' END, CASE WHEN COALESCE(Contract IS NULL OR Contract NOT IN ('Month-to-Month', 'One Year', 'Two Year'), TRUE) THEN 'Contract' END, CASE WHEN COALESCE(Device_Protection_Plan NOT IN ('Yes', 'No'), TRUE) THEN 'Device_Protection_Plan' END, CASE WHEN COALESCE(Gender NOT IN ('Male', 'Female'), TRUE) THEN 'Gender' END, CASE WHEN COALESCE(Internet_Service NOT IN ('Yes', 'No'), TRUE) THEN 'Internet_Service' END, CASE WHEN COALESCE(Married NOT IN ('Yes', 'No'), TRUE) THEN 'Married' END, CASE WHEN COALESCE(Monthly_Charge IS NULL OR isnan(Monthly_Charge) OR Monthly_Charge < 0 OR Monthly_Charge > 1000, TRUE) THEN 'Monthly_Charge' END, CASE WHEN COALESCE(Multiple_Lines NOT IN ('Yes', 'No'), TRUE) THEN 'Multiple_Lines' END, CASE WHEN COALESCE(Number_of_Referrals < 0 OR Number_of_Referrals > 100, TRUE) THEN 'Number_of_Referrals' END, CASE WHEN COALESCE(Online_Backup NOT IN ('Yes', 'No'), TRUE) THEN 'Online_Backup' END, CASE WHEN COALESCE(Online_Security NOT IN ('Yes', 'No'), TRUE) THEN 'Online_Security' END, CASE WHEN COALESCE(Paperless_Billing NOT IN ('Yes', 'No'), TRUE) THEN 'Paperless_Billing' END, CASE WHEN COALESCE(Phone_Service NOT IN ('Yes', 'No'), TRUE) THEN 'Phone_Service' END, CASE WHEN COALESCE(Premium_Support NOT IN ('Yes', 'No'), TRUE) THEN 'Premium_Support' END, CASE WHEN COALESCE(Streaming_Movies NOT IN ('Yes', 'No'), TRUE) THEN 'Streaming_Movies' END, CASE WHEN COALESCE(Streaming_Music NOT IN ('Yes', 'No'), TRUE) THEN 'Streaming_Music' END, CASE WHEN COALESCE(Streaming_TV NOT IN ('Yes', 'No'), TRUE) THEN 'Streaming_TV' END, CASE WHEN COALESCE(Tenure_in_Months IS NULL OR Tenure_in_Months < 0 OR Tenure_in_Months > 600, TRUE) THEN 'Tenure_in_Months' END, CASE WHEN COALESCE(isnan(Total_Charges) OR Total_Charges < 0, TRUE) THEN 'Total_Charges' END, CASE WHEN COALESCE(isnan(Total_Extra_Data_Charges) OR Total_Extra_Data_Charges < 0, TRUE) THEN 'Total_Extra_Data_Charges' END, CASE WHEN COALESCE(isnan(Total_Long_Distance_Charges) OR Total_Long_Distance_Charges < 0, TRUE) THEN 'Total_Long_Distance_Charges' END, CASE WHEN COALESCE(isnan(Total_Refunds) OR Total_Refunds < 0, TRUE) THEN 'Total_Refunds' END, CASE WHEN COALESCE(isnan(Total_Revenue) OR Total_Revenue < 0, TRUE) THEN 'Total_Revenue' END, CASE WHEN COALESCE(Unlimited_Data NOT IN ('Yes', 'No'), TRUE) THEN 'Unlimited_Data' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT * REPLACE (COALESCE(Number_of_Referrals, 0) AS Number_of_Referrals, COALESCE(Total_Charges, 0.0) AS Total_Charges, COALESCE(Total_Refunds, 0.0) AS Total_Refunds, COALESCE(Total_Extra_Data_Charges, 0.0) AS Total_Extra_Data_Charges, COALESCE(Total_Long_Distance_Charges, 0.0) AS Total_Long_Distance_Charges, COALESCE(Total_Revenue, 0.0) AS Total_Revenue, COALESCE(Gender, 'Male') AS Gender, COALESCE(Phone_Service, 'Yes') AS Phone_Service, COALESCE(Internet_Service, 'Yes') AS Internet_Service, COALESCE(Unlimited_Data, 'Yes') AS Unlimited_Data, COALESCE(Paperless_Billing, 'Yes') AS Paperless_Billing, COALESCE(Married, 'No') AS Married, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines, COALESCE(Online_Security, 'No') AS Online_Security, COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan, COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV, COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music, COALESCE(State, 'Uttar Pradesh') AS State, COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Internet_Type, 'Fiber Optic') AS Internet_Type, COALESCE(Payment_Method, 'Credit Card') AS Payment_Method) FROM scoring_requests)) WHERE len(reasons) = 0)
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
SELECT request_id, customer_ref, churn_probability, churn_probability >= threshold AS will_churn, threshold, model_name,
  COALESCE(Contract = 'Month-to-Month', FALSE) AS rule_baseline_would_flag FROM p
