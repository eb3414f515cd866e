UNPIVOT (SELECT count(*) - count(Customer_ID) AS Customer_ID, count(*) - count(Gender) AS Gender, count(*) - count(Age) AS Age, count(*) - count(Married) AS Married, count(*) - count(State) AS State, count(*) - count(Number_of_Referrals) AS Number_of_Referrals, count(*) - count(Tenure_in_Months) AS Tenure_in_Months, count(*) - count(Value_Deal) AS Value_Deal, count(*) - count(Phone_Service) AS Phone_Service, count(*) - count(Multiple_Lines) AS Multiple_Lines, count(*) - count(Internet_Service) AS Internet_Service, count(*) - count(Internet_Type) AS Internet_Type, count(*) - count(Online_Security) AS Online_Security, count(*) - count(Online_Backup) AS Online_Backup, count(*) - count(Device_Protection_Plan) AS Device_Protection_Plan, count(*) - count(Premium_Support) AS Premium_Support, count(*) - count(Streaming_TV) AS Streaming_TV, count(*) - count(Streaming_Movies) AS Streaming_Movies, count(*) - count(Streaming_Music) AS Streaming_Music, count(*) - count(Unlimited_Data) AS Unlimited_Data, count(*) - count(Contract) AS Contract, count(*) - count(Paperless_Billing) AS Paperless_Billing, count(*) - count(Payment_Method) AS Payment_Method, count(*) - count(Monthly_Charge) AS Monthly_Charge, count(*) - count(Total_Charges) AS Total_Charges, count(*) - count(Total_Refunds) AS Total_Refunds, count(*) - count(Total_Extra_Data_Charges) AS Total_Extra_Data_Charges, count(*) - count(Total_Long_Distance_Charges) AS Total_Long_Distance_Charges, count(*) - count(Total_Revenue) AS Total_Revenue, count(*) - count(Customer_Status) AS Customer_Status, count(*) - count(Churn_Category) AS Churn_Category, count(*) - count(Churn_Reason) AS Churn_Reason FROM subscribers) ON COLUMNS(*) INTO NAME column_name VALUE null_count
