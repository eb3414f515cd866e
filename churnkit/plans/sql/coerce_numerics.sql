SELECT * FROM (
SELECT 'Age' AS column_name, count(*) - count(Age) AS null_rows, count_if(isnan(Age::DOUBLE) OR isinf(Age::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Number_of_Referrals' AS column_name, count(*) - count(Number_of_Referrals) AS null_rows, count_if(isnan(Number_of_Referrals::DOUBLE) OR isinf(Number_of_Referrals::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Tenure_in_Months' AS column_name, count(*) - count(Tenure_in_Months) AS null_rows, count_if(isnan(Tenure_in_Months::DOUBLE) OR isinf(Tenure_in_Months::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Monthly_Charge' AS column_name, count(*) - count(Monthly_Charge) AS null_rows, count_if(isnan(Monthly_Charge::DOUBLE) OR isinf(Monthly_Charge::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Total_Charges' AS column_name, count(*) - count(Total_Charges) AS null_rows, count_if(isnan(Total_Charges::DOUBLE) OR isinf(Total_Charges::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Total_Refunds' AS column_name, count(*) - count(Total_Refunds) AS null_rows, count_if(isnan(Total_Refunds::DOUBLE) OR isinf(Total_Refunds::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Total_Extra_Data_Charges' AS column_name, count(*) - count(Total_Extra_Data_Charges) AS null_rows, count_if(isnan(Total_Extra_Data_Charges::DOUBLE) OR isinf(Total_Extra_Data_Charges::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Total_Long_Distance_Charges' AS column_name, count(*) - count(Total_Long_Distance_Charges) AS null_rows, count_if(isnan(Total_Long_Distance_Charges::DOUBLE) OR isinf(Total_Long_Distance_Charges::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
UNION ALL SELECT 'Total_Revenue' AS column_name, count(*) - count(Total_Revenue) AS null_rows, count_if(isnan(Total_Revenue::DOUBLE) OR isinf(Total_Revenue::DOUBLE)) AS nonfinite_rows FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
) WHERE null_rows > 0 OR nonfinite_rows > 0
