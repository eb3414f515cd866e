WITH l AS (SELECT * FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')), s AS (SELECT avg(Age::DOUBLE) AS Age_m, COALESCE(NULLIF(stddev_pop(Age::DOUBLE), 0), 1) AS Age_s, avg(Number_of_Referrals::DOUBLE) AS Number_of_Referrals_m, COALESCE(NULLIF(stddev_pop(Number_of_Referrals::DOUBLE), 0), 1) AS Number_of_Referrals_s, avg(Tenure_in_Months::DOUBLE) AS Tenure_in_Months_m, COALESCE(NULLIF(stddev_pop(Tenure_in_Months::DOUBLE), 0), 1) AS Tenure_in_Months_s, avg(Monthly_Charge::DOUBLE) AS Monthly_Charge_m, COALESCE(NULLIF(stddev_pop(Monthly_Charge::DOUBLE), 0), 1) AS Monthly_Charge_s, avg(Total_Charges::DOUBLE) AS Total_Charges_m, COALESCE(NULLIF(stddev_pop(Total_Charges::DOUBLE), 0), 1) AS Total_Charges_s, avg(Total_Refunds::DOUBLE) AS Total_Refunds_m, COALESCE(NULLIF(stddev_pop(Total_Refunds::DOUBLE), 0), 1) AS Total_Refunds_s, avg(Total_Extra_Data_Charges::DOUBLE) AS Total_Extra_Data_Charges_m, COALESCE(NULLIF(stddev_pop(Total_Extra_Data_Charges::DOUBLE), 0), 1) AS Total_Extra_Data_Charges_s, avg(Total_Long_Distance_Charges::DOUBLE) AS Total_Long_Distance_Charges_m, COALESCE(NULLIF(stddev_pop(Total_Long_Distance_Charges::DOUBLE), 0), 1) AS Total_Long_Distance_Charges_s, avg(Total_Revenue::DOUBLE) AS Total_Revenue_m, COALESCE(NULLIF(stddev_pop(Total_Revenue::DOUBLE), 0), 1) AS Total_Revenue_s FROM l)
SELECT Customer_ID, (Age - s.Age_m) / s.Age_s AS Age, (Number_of_Referrals - s.Number_of_Referrals_m) / s.Number_of_Referrals_s AS Number_of_Referrals, (Tenure_in_Months - s.Tenure_in_Months_m) / s.Tenure_in_Months_s AS Tenure_in_Months, (Monthly_Charge - s.Monthly_Charge_m) / s.Monthly_Charge_s AS Monthly_Charge, (Total_Charges - s.Total_Charges_m) / s.Total_Charges_s AS Total_Charges, (Total_Refunds - s.Total_Refunds_m) / s.Total_Refunds_s AS Total_Refunds, (Total_Extra_Data_Charges - s.Total_Extra_Data_Charges_m) / s.Total_Extra_Data_Charges_s AS Total_Extra_Data_Charges, (Total_Long_Distance_Charges - s.Total_Long_Distance_Charges_m) / s.Total_Long_Distance_Charges_s AS Total_Long_Distance_Charges, (Total_Revenue - s.Total_Revenue_m) / s.Total_Revenue_s AS Total_Revenue
FROM l, s
