SELECT
  (SELECT Gender FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Gender IS NOT NULL GROUP BY Gender ORDER BY count(*) DESC, Gender LIMIT 1) AS Gender,
  (SELECT Age FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Age IS NOT NULL GROUP BY Age ORDER BY count(*) DESC, Age LIMIT 1) AS Age,
  (SELECT Married FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Married IS NOT NULL GROUP BY Married ORDER BY count(*) DESC, Married LIMIT 1) AS Married,
  (SELECT State FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND State IS NOT NULL GROUP BY State ORDER BY count(*) DESC, State LIMIT 1) AS State,
  (SELECT Number_of_Referrals FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Number_of_Referrals IS NOT NULL GROUP BY Number_of_Referrals ORDER BY count(*) DESC, Number_of_Referrals LIMIT 1) AS Number_of_Referrals,
  (SELECT Tenure_in_Months FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Tenure_in_Months IS NOT NULL GROUP BY Tenure_in_Months ORDER BY count(*) DESC, Tenure_in_Months LIMIT 1) AS Tenure_in_Months,
  (SELECT Value_Deal FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Value_Deal IS NOT NULL GROUP BY Value_Deal ORDER BY count(*) DESC, Value_Deal LIMIT 1) AS Value_Deal,
  (SELECT Phone_Service FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Phone_Service IS NOT NULL GROUP BY Phone_Service ORDER BY count(*) DESC, Phone_Service LIMIT 1) AS Phone_Service,
  (SELECT Multiple_Lines FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Multiple_Lines IS NOT NULL GROUP BY Multiple_Lines ORDER BY count(*) DESC, Multiple_Lines LIMIT 1) AS Multiple_Lines,
  (SELECT Internet_Service FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Internet_Service IS NOT NULL GROUP BY Internet_Service ORDER BY count(*) DESC, Internet_Service LIMIT 1) AS Internet_Service,
  (SELECT Internet_Type FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Internet_Type IS NOT NULL GROUP BY Internet_Type ORDER BY count(*) DESC, Internet_Type LIMIT 1) AS Internet_Type,
  (SELECT Online_Security FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Online_Security IS NOT NULL GROUP BY Online_Security ORDER BY count(*) DESC, Online_Security LIMIT 1) AS Online_Security,
  (SELECT Online_Backup FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Online_Backup IS NOT NULL GROUP BY Online_Backup ORDER BY count(*) DESC, Online_Backup LIMIT 1) AS Online_Backup,
  (SELECT Device_Protection_Plan FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Device_Protection_Plan IS NOT NULL GROUP BY Device_Protection_Plan ORDER BY count(*) DESC, Device_Protection_Plan LIMIT 1) AS Device_Protection_Plan,
  (SELECT Premium_Support FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Premium_Support IS NOT NULL GROUP BY Premium_Support ORDER BY count(*) DESC, Premium_Support LIMIT 1) AS Premium_Support,
  (SELECT Streaming_TV FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Streaming_TV IS NOT NULL GROUP BY Streaming_TV ORDER BY count(*) DESC, Streaming_TV LIMIT 1) AS Streaming_TV,
  (SELECT Streaming_Movies FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Streaming_Movies IS NOT NULL GROUP BY Streaming_Movies ORDER BY count(*) DESC, Streaming_Movies LIMIT 1) AS Streaming_Movies,
  (SELECT Streaming_Music FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Streaming_Music IS NOT NULL GROUP BY Streaming_Music ORDER BY count(*) DESC, Streaming_Music LIMIT 1) AS Streaming_Music,
  (SELECT Unlimited_Data FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Unlimited_Data IS NOT NULL GROUP BY Unlimited_Data ORDER BY count(*) DESC, Unlimited_Data LIMIT 1) AS Unlimited_Data,
  (SELECT Contract FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Contract IS NOT NULL GROUP BY Contract ORDER BY count(*) DESC, Contract LIMIT 1) AS Contract,
  (SELECT Paperless_Billing FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Paperless_Billing IS NOT NULL GROUP BY Paperless_Billing ORDER BY count(*) DESC, Paperless_Billing LIMIT 1) AS Paperless_Billing,
  (SELECT Payment_Method FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Payment_Method IS NOT NULL GROUP BY Payment_Method ORDER BY count(*) DESC, Payment_Method LIMIT 1) AS Payment_Method,
  (SELECT Monthly_Charge FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Monthly_Charge IS NOT NULL GROUP BY Monthly_Charge ORDER BY count(*) DESC, Monthly_Charge LIMIT 1) AS Monthly_Charge,
  (SELECT Total_Charges FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Total_Charges IS NOT NULL GROUP BY Total_Charges ORDER BY count(*) DESC, Total_Charges LIMIT 1) AS Total_Charges,
  (SELECT Total_Refunds FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Total_Refunds IS NOT NULL GROUP BY Total_Refunds ORDER BY count(*) DESC, Total_Refunds LIMIT 1) AS Total_Refunds,
  (SELECT Total_Extra_Data_Charges FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Total_Extra_Data_Charges IS NOT NULL GROUP BY Total_Extra_Data_Charges ORDER BY count(*) DESC, Total_Extra_Data_Charges LIMIT 1) AS Total_Extra_Data_Charges,
  (SELECT Total_Long_Distance_Charges FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Total_Long_Distance_Charges IS NOT NULL GROUP BY Total_Long_Distance_Charges ORDER BY count(*) DESC, Total_Long_Distance_Charges LIMIT 1) AS Total_Long_Distance_Charges,
  (SELECT Total_Revenue FROM subscribers WHERE Customer_Status IN ('Churned','Stayed') AND Total_Revenue IS NOT NULL GROUP BY Total_Revenue ORDER BY count(*) DESC, Total_Revenue LIMIT 1) AS Total_Revenue
