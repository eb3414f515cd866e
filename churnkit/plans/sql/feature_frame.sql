SELECT Customer_ID, Age::DOUBLE AS Age, Number_of_Referrals::DOUBLE AS Number_of_Referrals, Tenure_in_Months::DOUBLE AS Tenure_in_Months, Monthly_Charge::DOUBLE AS Monthly_Charge, Total_Charges::DOUBLE AS Total_Charges, Total_Refunds::DOUBLE AS Total_Refunds, Total_Extra_Data_Charges::DOUBLE AS Total_Extra_Data_Charges, Total_Long_Distance_Charges::DOUBLE AS Total_Long_Distance_Charges, Total_Revenue::DOUBLE AS Total_Revenue, Gender, Married, State, Value_Deal, Phone_Service, Multiple_Lines, Internet_Service, Internet_Type, Online_Security, Online_Backup, Device_Protection_Plan, Premium_Support, Streaming_TV, Streaming_Movies, Streaming_Music, Unlimited_Data, Contract, Paperless_Billing, Payment_Method,
  CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END::INTEGER AS label
FROM (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data) FROM subscribers WHERE Customer_Status IN ('Churned','Stayed'))
WHERE Age IS NOT NULL AND Number_of_Referrals IS NOT NULL AND Tenure_in_Months IS NOT NULL AND Monthly_Charge IS NOT NULL AND Total_Charges IS NOT NULL AND Total_Refunds IS NOT NULL AND Total_Extra_Data_Charges IS NOT NULL AND Total_Long_Distance_Charges IS NOT NULL AND Total_Revenue IS NOT NULL AND Gender IS NOT NULL AND Married IS NOT NULL AND State IS NOT NULL AND Value_Deal IS NOT NULL AND Phone_Service IS NOT NULL AND Multiple_Lines IS NOT NULL AND Internet_Service IS NOT NULL AND Internet_Type IS NOT NULL AND Online_Security IS NOT NULL AND Online_Backup IS NOT NULL AND Device_Protection_Plan IS NOT NULL AND Premium_Support IS NOT NULL AND Streaming_TV IS NOT NULL AND Streaming_Movies IS NOT NULL AND Streaming_Music IS NOT NULL AND Unlimited_Data IS NOT NULL AND Contract IS NOT NULL AND Paperless_Billing IS NOT NULL AND Payment_Method IS NOT NULL
