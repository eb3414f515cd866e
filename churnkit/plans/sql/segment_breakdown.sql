WITH pr AS (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data) FROM subscribers)
SELECT 'Gender' AS dimension, Gender AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Gender
UNION ALL SELECT 'Married' AS dimension, Married AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Married
UNION ALL SELECT 'State' AS dimension, State AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY State
UNION ALL SELECT 'Contract' AS dimension, Contract AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Contract
UNION ALL SELECT 'Payment_Method' AS dimension, Payment_Method AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Payment_Method
UNION ALL SELECT 'Internet_Type' AS dimension, Internet_Type AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Internet_Type
UNION ALL SELECT 'Value_Deal' AS dimension, Value_Deal AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Value_Deal
UNION ALL SELECT 'Phone_Service' AS dimension, Phone_Service AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Phone_Service
UNION ALL SELECT 'Internet_Service' AS dimension, Internet_Service AS value, count(*) AS customers, count_if(Customer_Status = 'Churned') AS churners, CAST(COALESCE(sum(CASE WHEN Customer_Status = 'Churned' THEN CAST(Total_Revenue AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS churned_revenue FROM pr GROUP BY Internet_Service
