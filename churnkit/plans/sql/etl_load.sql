SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data, COALESCE(Churn_Category, 'Others') AS Churn_Category,
  COALESCE(Churn_Reason, 'Others') AS Churn_Reason)
FROM subscribers
