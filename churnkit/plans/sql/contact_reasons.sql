WITH b AS (
  SELECT * FROM scorer_bundles ORDER BY created_at DESC, bundle_id DESC LIMIT 1
), t AS (
  SELECT DISTINCT st.* FROM scorer_terms st JOIN b ON st.bundle_id = b.bundle_id
), r AS (
  SELECT row_number() OVER () AS rid, * REPLACE (
    COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
    COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
    COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
    COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
    COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
    COALESCE(Unlimited_Data, 'No') AS Unlimited_Data)
  FROM subscribers
), v AS (
  SELECT * FROM (SELECT rid,
    Age::VARCHAR AS Age, Number_of_Referrals::VARCHAR AS Number_of_Referrals,
    Tenure_in_Months::VARCHAR AS Tenure_in_Months, Monthly_Charge::VARCHAR AS Monthly_Charge,
    Total_Charges::VARCHAR AS Total_Charges, Total_Refunds::VARCHAR AS Total_Refunds,
    Total_Extra_Data_Charges::VARCHAR AS Total_Extra_Data_Charges,
    Total_Long_Distance_Charges::VARCHAR AS Total_Long_Distance_Charges, Total_Revenue::VARCHAR AS Total_Revenue,
    Gender::VARCHAR AS Gender, Married::VARCHAR AS Married, State::VARCHAR AS State,
    Value_Deal::VARCHAR AS Value_Deal, Phone_Service::VARCHAR AS Phone_Service,
    Multiple_Lines::VARCHAR AS Multiple_Lines, Internet_Service::VARCHAR AS Internet_Service,
    Internet_Type::VARCHAR AS Internet_Type, Online_Security::VARCHAR AS Online_Security,
    Online_Backup::VARCHAR AS Online_Backup, Device_Protection_Plan::VARCHAR AS Device_Protection_Plan,
    Premium_Support::VARCHAR AS Premium_Support, Streaming_TV::VARCHAR AS Streaming_TV,
    Streaming_Movies::VARCHAR AS Streaming_Movies, Streaming_Music::VARCHAR AS Streaming_Music,
    Unlimited_Data::VARCHAR AS Unlimited_Data, Contract::VARCHAR AS Contract,
    Paperless_Billing::VARCHAR AS Paperless_Billing, Payment_Method::VARCHAR AS Payment_Method FROM r)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (
    Age, Number_of_Referrals, Tenure_in_Months, Monthly_Charge, Total_Charges, Total_Refunds,
    Total_Extra_Data_Charges, Total_Long_Distance_Charges, Total_Revenue, Gender, Married, State, Value_Deal,
    Phone_Service, Multiple_Lines, Internet_Service, Internet_Type, Online_Security, Online_Backup,
    Device_Protection_Plan, Premium_Support, Streaming_TV, Streaming_Movies, Streaming_Music, Unlimited_Data,
    Contract, Paperless_Billing, Payment_Method))
), c AS (
  SELECT v.rid, v.feature, v.value,
    v.feature NOT IN ('Age', 'Number_of_Referrals', 'Tenure_in_Months', 'Monthly_Charge', 
      'Total_Charges', 'Total_Refunds', 'Total_Extra_Data_Charges', 'Total_Long_Distance_Charges', 'Total_Revenue')
      OR COALESCE(isfinite(TRY_CAST(v.value AS DOUBLE)), false) AS known,
    COALESCE(sum(CASE WHEN t.level IS NULL THEN t.weight * (TRY_CAST(v.value AS DOUBLE) - t.center) / NULLIF(t.scale, 0)
      ELSE t.weight END), 0.0) AS added
  FROM v LEFT JOIN t ON t.feature = v.feature AND (t.level IS NULL OR t.level = v.value)
  GROUP BY v.rid, v.feature, v.value
), usual AS (
  SELECT c.feature, avg(c.added) AS added
  FROM c JOIN r ON r.rid = c.rid WHERE c.known AND r.Customer_Status IN ('Churned', 'Stayed') GROUP BY c.feature
), listed AS (
  SELECT r.rid, r.Customer_ID, 1.0 / (1.0 + exp(-(any_value(b.intercept) + sum(c.added)))) AS churn_probability
  FROM r JOIN c ON c.rid = r.rid CROSS JOIN b WHERE r.Customer_Status = 'Joined'
  GROUP BY r.rid, r.Customer_ID HAVING bool_and(c.known) AND churn_probability >= any_value(b.threshold)
), e AS (
  SELECT l.rid, l.Customer_ID, l.churn_probability, c.feature, c.value, c.added - COALESCE(u.added, 0.0) AS effect
  FROM listed l JOIN c ON c.rid = l.rid LEFT JOIN usual u ON u.feature = c.feature
)
SELECT Customer_ID, churn_probability,
  row_number() OVER (PARTITION BY rid ORDER BY effect DESC, feature)::INTEGER AS rank, feature, value, effect
FROM e WHERE effect > 0.000001 QUALIFY rank <= 3
