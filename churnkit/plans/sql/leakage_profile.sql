WITH l AS (SELECT * FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')), r AS (
SELECT 'Gender' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Gender IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Gender IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Age' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Age IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Age IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Married' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Married IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Married IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'State' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (State IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (State IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Number_of_Referrals' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Number_of_Referrals IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Number_of_Referrals IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Tenure_in_Months' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Tenure_in_Months IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Tenure_in_Months IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Value_Deal' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Value_Deal IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Value_Deal IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Phone_Service' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Phone_Service IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Phone_Service IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Multiple_Lines' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Multiple_Lines IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Multiple_Lines IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Internet_Service' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Internet_Service IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Internet_Service IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Internet_Type' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Internet_Type IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Internet_Type IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Online_Security' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Online_Security IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Online_Security IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Online_Backup' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Online_Backup IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Online_Backup IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Device_Protection_Plan' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Device_Protection_Plan IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Device_Protection_Plan IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Premium_Support' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Premium_Support IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Premium_Support IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Streaming_TV' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Streaming_TV IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Streaming_TV IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Streaming_Movies' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Streaming_Movies IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Streaming_Movies IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Streaming_Music' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Streaming_Music IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Streaming_Music IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Unlimited_Data' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Unlimited_Data IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Unlimited_Data IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Contract' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Contract IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Contract IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Paperless_Billing' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Paperless_Billing IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Paperless_Billing IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Payment_Method' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Payment_Method IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Payment_Method IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Monthly_Charge' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Monthly_Charge IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Monthly_Charge IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Total_Charges' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Total_Charges IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Total_Charges IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Total_Refunds' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Total_Refunds IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Total_Refunds IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Total_Extra_Data_Charges' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Total_Extra_Data_Charges IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Total_Extra_Data_Charges IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Total_Long_Distance_Charges' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Total_Long_Distance_Charges IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Total_Long_Distance_Charges IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Total_Revenue' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Total_Revenue IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Total_Revenue IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Churn_Category' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Churn_Category IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Churn_Category IS NOT NULL)::DOUBLE END) AS n FROM l
UNION ALL SELECT 'Churn_Reason' AS column_name, avg(CASE WHEN Customer_Status = 'Churned' THEN (Churn_Reason IS NOT NULL)::DOUBLE END) AS p, avg(CASE WHEN Customer_Status = 'Stayed' THEN (Churn_Reason IS NOT NULL)::DOUBLE END) AS n FROM l
)
SELECT column_name, 'Churned' AS status, p AS nonnull_rate, COALESCE((p = 1 AND n = 0) OR (p = 0 AND n = 1), FALSE) AS leaks FROM r
UNION ALL SELECT column_name, 'Stayed', n, COALESCE((p = 1 AND n = 0) OR (p = 0 AND n = 1), FALSE) FROM r
