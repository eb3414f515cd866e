SELECT count(*) - count(Customer_ID) AS Customer_ID_Null_Count,
  count(*) - count(Gender) AS Gender_Null_Count,
  count(*) - count(Age) AS Age_Null_Count,
  count(*) - count(Married) AS Married_Null_Count,
  count(*) - count(State) AS State_Null_Count,
  count(*) - count(Number_of_Referrals) AS Number_of_Referrals_Null_Count,
  count(*) - count(Tenure_in_Months) AS Tenure_in_Months_Null_Count,
  count(*) - count(Value_Deal) AS Value_Deal_Null_Count,
  count(*) - count(Phone_Service) AS Phone_Service_Null_Count,
  count(*) - count(Multiple_Lines) AS Multiple_Lines_Null_Count,
  count(*) - count(Internet_Service) AS Internet_Service_Null_Count,
  count(*) - count(Internet_Type) AS Internet_Type_Null_Count,
  count(*) - count(Online_Security) AS Online_Security_Null_Count,
  count(*) - count(Online_Backup) AS Online_Backup_Null_Count,
  count(*) - count(Device_Protection_Plan) AS Device_Protection_Plan_Null_Count,
  count(*) - count(Premium_Support) AS Premium_Support_Null_Count,
  count(*) - count(Streaming_TV) AS Streaming_TV_Null_Count,
  count(*) - count(Streaming_Movies) AS Streaming_Movies_Null_Count,
  count(*) - count(Streaming_Music) AS Streaming_Music_Null_Count,
  count(*) - count(Unlimited_Data) AS Unlimited_Data_Null_Count,
  count(*) - count(Contract) AS Contract_Null_Count,
  count(*) - count(Paperless_Billing) AS Paperless_Billing_Null_Count,
  count(*) - count(Payment_Method) AS Payment_Method_Null_Count,
  count(*) - count(Monthly_Charge) AS Monthly_Charge_Null_Count,
  count(*) - count(Total_Charges) AS Total_Charges_Null_Count,
  count(*) - count(Total_Refunds) AS Total_Refunds_Null_Count,
  count(*) - count(Total_Extra_Data_Charges) AS Total_Extra_Data_Charges_Null_Count,
  count(*) - count(Total_Long_Distance_Charges) AS Total_Long_Distance_Charges_Null_Count,
  count(*) - count(Total_Revenue) AS Total_Revenue_Null_Count,
  count(*) - count(Customer_Status) AS Customer_Status_Null_Count,
  count(*) - count(Churn_Category) AS Churn_Category_Null_Count,
  count(*) - count(Churn_Reason) AS Churn_Reason_Null_Count
FROM subscribers
