SELECT request_id, COALESCE(Gender, 'Male') AS Gender, Age, COALESCE(Married, 'No') AS Married, COALESCE(State, 'Uttar Pradesh') AS State, COALESCE(Number_of_Referrals, 0) AS Number_of_Referrals, Tenure_in_Months, COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Phone_Service, 'Yes') AS Phone_Service, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines, COALESCE(Internet_Service, 'Yes') AS Internet_Service, COALESCE(Internet_Type, 'Fiber Optic') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security, COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan, COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV, COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music, COALESCE(Unlimited_Data, 'Yes') AS Unlimited_Data, Contract, COALESCE(Paperless_Billing, 'Yes') AS Paperless_Billing, COALESCE(Payment_Method, 'Credit Card') AS Payment_Method, Monthly_Charge, COALESCE(Total_Charges, 0.0) AS Total_Charges, COALESCE(Total_Refunds, 0.0) AS Total_Refunds, COALESCE(Total_Extra_Data_Charges, 0.0) AS Total_Extra_Data_Charges, COALESCE(Total_Long_Distance_Charges, 0.0) AS Total_Long_Distance_Charges, COALESCE(Total_Revenue, 0.0) AS Total_Revenue
FROM scoring_requests
