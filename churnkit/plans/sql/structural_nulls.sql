SELECT
  count_if(Internet_Type IS NULL AND Online_Security IS NULL AND Online_Backup IS NULL AND Device_Protection_Plan IS NULL
    AND Premium_Support IS NULL AND Streaming_TV IS NULL AND Streaming_Movies IS NULL AND Streaming_Music IS NULL
    AND Unlimited_Data IS NULL) AS internet_block_null_rows,
  count_if(Value_Deal IS NULL) AS value_deal_null_rows
FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')
