WITH l AS (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data) FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')),
c AS (UNPIVOT (SELECT count(*) - count(Gender) AS Gender, count(*) - count(Married) AS Married, count(*) - count(State) AS State, count(*) - count(Value_Deal) AS Value_Deal, count(*) - count(Phone_Service) AS Phone_Service, count(*) - count(Multiple_Lines) AS Multiple_Lines, count(*) - count(Internet_Service) AS Internet_Service, count(*) - count(Internet_Type) AS Internet_Type, count(*) - count(Online_Security) AS Online_Security, count(*) - count(Online_Backup) AS Online_Backup, count(*) - count(Device_Protection_Plan) AS Device_Protection_Plan, count(*) - count(Premium_Support) AS Premium_Support, count(*) - count(Streaming_TV) AS Streaming_TV, count(*) - count(Streaming_Movies) AS Streaming_Movies, count(*) - count(Streaming_Music) AS Streaming_Music, count(*) - count(Unlimited_Data) AS Unlimited_Data, count(*) - count(Contract) AS Contract, count(*) - count(Paperless_Billing) AS Paperless_Billing, count(*) - count(Payment_Method) AS Payment_Method FROM l) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
SELECT * FROM c WHERE null_rows > 0
