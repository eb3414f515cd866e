WITH f AS (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data) FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')),
ff AS (SELECT * FROM f WHERE Age IS NOT NULL AND Number_of_Referrals IS NOT NULL AND Tenure_in_Months IS NOT NULL AND Monthly_Charge IS NOT NULL AND Total_Charges IS NOT NULL AND Total_Refunds IS NOT NULL AND Total_Extra_Data_Charges IS NOT NULL AND Total_Long_Distance_Charges IS NOT NULL AND Total_Revenue IS NOT NULL AND Gender IS NOT NULL AND Married IS NOT NULL AND State IS NOT NULL AND Value_Deal IS NOT NULL AND Phone_Service IS NOT NULL AND Multiple_Lines IS NOT NULL AND Internet_Service IS NOT NULL AND Internet_Type IS NOT NULL AND Online_Security IS NOT NULL AND Online_Backup IS NOT NULL AND Device_Protection_Plan IS NOT NULL AND Premium_Support IS NOT NULL AND Streaming_TV IS NOT NULL AND Streaming_Movies IS NOT NULL AND Streaming_Music IS NOT NULL AND Unlimited_Data IS NOT NULL AND Contract IS NOT NULL AND Paperless_Billing IS NOT NULL AND Payment_Method IS NOT NULL),
s AS (SELECT avg(Age::DOUBLE) AS Age_m, COALESCE(NULLIF(stddev_pop(Age::DOUBLE), 0), 1) AS Age_s, avg(Number_of_Referrals::DOUBLE) AS Number_of_Referrals_m, COALESCE(NULLIF(stddev_pop(Number_of_Referrals::DOUBLE), 0), 1) AS Number_of_Referrals_s, avg(Tenure_in_Months::DOUBLE) AS Tenure_in_Months_m, COALESCE(NULLIF(stddev_pop(Tenure_in_Months::DOUBLE), 0), 1) AS Tenure_in_Months_s, avg(Monthly_Charge::DOUBLE) AS Monthly_Charge_m, COALESCE(NULLIF(stddev_pop(Monthly_Charge::DOUBLE), 0), 1) AS Monthly_Charge_s, avg(Total_Charges::DOUBLE) AS Total_Charges_m, COALESCE(NULLIF(stddev_pop(Total_Charges::DOUBLE), 0), 1) AS Total_Charges_s, avg(Total_Refunds::DOUBLE) AS Total_Refunds_m, COALESCE(NULLIF(stddev_pop(Total_Refunds::DOUBLE), 0), 1) AS Total_Refunds_s, avg(Total_Extra_Data_Charges::DOUBLE) AS Total_Extra_Data_Charges_m, COALESCE(NULLIF(stddev_pop(Total_Extra_Data_Charges::DOUBLE), 0), 1) AS Total_Extra_Data_Charges_s, avg(Total_Long_Distance_Charges::DOUBLE) AS Total_Long_Distance_Charges_m, COALESCE(NULLIF(stddev_pop(Total_Long_Distance_Charges::DOUBLE), 0), 1) AS Total_Long_Distance_Charges_s, avg(Total_Revenue::DOUBLE) AS Total_Revenue_m, COALESCE(NULLIF(stddev_pop(Total_Revenue::DOUBLE), 0), 1) AS Total_Revenue_s FROM ff)
SELECT Customer_ID, list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat([(Age - s.Age_m) / s.Age_s, (Number_of_Referrals - s.Number_of_Referrals_m) / s.Number_of_Referrals_s, (Tenure_in_Months - s.Tenure_in_Months_m) / s.Tenure_in_Months_s, (Monthly_Charge - s.Monthly_Charge_m) / s.Monthly_Charge_s, (Total_Charges - s.Total_Charges_m) / s.Total_Charges_s, (Total_Refunds - s.Total_Refunds_m) / s.Total_Refunds_s, (Total_Extra_Data_Charges - s.Total_Extra_Data_Charges_m) / s.Total_Extra_Data_Charges_s, (Total_Long_Distance_Charges - s.Total_Long_Distance_Charges_m) / s.Total_Long_Distance_Charges_s, (Total_Revenue - s.Total_Revenue_m) / s.Total_Revenue_s], list_transform((SELECT list(DISTINCT v.Gender ORDER BY v.Gender) FROM ff v), lambda x: CASE WHEN x = ff.Gender THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Married ORDER BY v.Married) FROM ff v), lambda x: CASE WHEN x = ff.Married THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.State ORDER BY v.State) FROM ff v), lambda x: CASE WHEN x = ff.State THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Value_Deal ORDER BY v.Value_Deal) FROM ff v), lambda x: CASE WHEN x = ff.Value_Deal THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Phone_Service ORDER BY v.Phone_Service) FROM ff v), lambda x: CASE WHEN x = ff.Phone_Service THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Multiple_Lines ORDER BY v.Multiple_Lines) FROM ff v), lambda x: CASE WHEN x = ff.Multiple_Lines THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Internet_Service ORDER BY v.Internet_Service) FROM ff v), lambda x: CASE WHEN x = ff.Internet_Service THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Internet_Type ORDER BY v.Internet_Type) FROM ff v), lambda x: CASE WHEN x = ff.Internet_Type THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Online_Security ORDER BY v.Online_Security) FROM ff v), lambda x: CASE WHEN x = ff.Online_Security THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Online_Backup ORDER BY v.Online_Backup) FROM ff v), lambda x: CASE WHEN x = ff.Online_Backup THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Device_Protection_Plan ORDER BY v.Device_Protection_Plan) FROM ff v), lambda x: CASE WHEN x = ff.Device_Protection_Plan THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Premium_Support ORDER BY v.Premium_Support) FROM ff v), lambda x: CASE WHEN x = ff.Premium_Support THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Streaming_TV ORDER BY v.Streaming_TV) FROM ff v), lambda x: CASE WHEN x = ff.Streaming_TV THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Streaming_Movies ORDER BY v.Streaming_Movies) FROM ff v), lambda x: CASE WHEN x = ff.Streaming_Movies THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Streaming_Music ORDER BY v.Streaming_Music) FROM ff v), lambda x: CASE WHEN x = ff.Streaming_Music THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Unlimited_Data ORDER BY v.Unlimited_Data) FROM ff v), lambda x: CASE WHEN x = ff.Unlimited_Data THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Contract ORDER BY v.Contract) FROM ff v), lambda x: CASE WHEN x = ff.Contract THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Paperless_Billing ORDER BY v.Paperless_Billing) FROM ff v), lambda x: CASE WHEN x = ff.Paperless_Billing THEN 1.0 ELSE 0.0 END)), list_transform((SELECT list(DISTINCT v.Payment_Method ORDER BY v.Payment_Method) FROM ff v), lambda x: CASE WHEN x = ff.Payment_Method THEN 1.0 ELSE 0.0 END)) AS features,
  CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END::INTEGER AS label
FROM ff, s
