WITH f AS (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data) FROM subscribers WHERE Customer_Status IN ('Churned','Stayed')), d AS (
  SELECT DISTINCT 0 AS fi, 'Gender' AS feature, Gender AS value FROM f WHERE Gender IS NOT NULL
  UNION ALL SELECT DISTINCT 1 AS fi, 'Married' AS feature, Married AS value FROM f WHERE Married IS NOT NULL
  UNION ALL SELECT DISTINCT 2 AS fi, 'State' AS feature, State AS value FROM f WHERE State IS NOT NULL
  UNION ALL SELECT DISTINCT 3 AS fi, 'Value_Deal' AS feature, Value_Deal AS value FROM f WHERE Value_Deal IS NOT NULL
  UNION ALL SELECT DISTINCT 4 AS fi, 'Phone_Service' AS feature, Phone_Service AS value FROM f WHERE Phone_Service IS NOT NULL
  UNION ALL SELECT DISTINCT 5 AS fi, 'Multiple_Lines' AS feature, Multiple_Lines AS value FROM f WHERE Multiple_Lines IS NOT NULL
  UNION ALL SELECT DISTINCT 6 AS fi, 'Internet_Service' AS feature, Internet_Service AS value FROM f WHERE Internet_Service IS NOT NULL
  UNION ALL SELECT DISTINCT 7 AS fi, 'Internet_Type' AS feature, Internet_Type AS value FROM f WHERE Internet_Type IS NOT NULL
  UNION ALL SELECT DISTINCT 8 AS fi, 'Online_Security' AS feature, Online_Security AS value FROM f WHERE Online_Security IS NOT NULL
  UNION ALL SELECT DISTINCT 9 AS fi, 'Online_Backup' AS feature, Online_Backup AS value FROM f WHERE Online_Backup IS NOT NULL
  UNION ALL SELECT DISTINCT 10 AS fi, 'Device_Protection_Plan' AS feature, Device_Protection_Plan AS value FROM f WHERE Device_Protection_Plan IS NOT NULL
  UNION ALL SELECT DISTINCT 11 AS fi, 'Premium_Support' AS feature, Premium_Support AS value FROM f WHERE Premium_Support IS NOT NULL
  UNION ALL SELECT DISTINCT 12 AS fi, 'Streaming_TV' AS feature, Streaming_TV AS value FROM f WHERE Streaming_TV IS NOT NULL
  UNION ALL SELECT DISTINCT 13 AS fi, 'Streaming_Movies' AS feature, Streaming_Movies AS value FROM f WHERE Streaming_Movies IS NOT NULL
  UNION ALL SELECT DISTINCT 14 AS fi, 'Streaming_Music' AS feature, Streaming_Music AS value FROM f WHERE Streaming_Music IS NOT NULL
  UNION ALL SELECT DISTINCT 15 AS fi, 'Unlimited_Data' AS feature, Unlimited_Data AS value FROM f WHERE Unlimited_Data IS NOT NULL
  UNION ALL SELECT DISTINCT 16 AS fi, 'Contract' AS feature, Contract AS value FROM f WHERE Contract IS NOT NULL
  UNION ALL SELECT DISTINCT 17 AS fi, 'Paperless_Billing' AS feature, Paperless_Billing AS value FROM f WHERE Paperless_Billing IS NOT NULL
  UNION ALL SELECT DISTINCT 18 AS fi, 'Payment_Method' AS feature, Payment_Method AS value FROM f WHERE Payment_Method IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS pos FROM d
), sizes AS (SELECT fi, count(*) AS k FROM d GROUP BY fi
), off AS (SELECT fi, COALESCE(sum(k) OVER (ORDER BY fi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM sizes)
SELECT (9 + off.o + r.pos)::INTEGER AS slot, r.feature, r.value FROM r JOIN off USING (fi)
UNION ALL SELECT * FROM (VALUES (0, 'Age', NULL), (1, 'Number_of_Referrals', NULL), (2, 'Tenure_in_Months', NULL), (3, 'Monthly_Charge', NULL), (4, 'Total_Charges', NULL), (5, 'Total_Refunds', NULL), (6, 'Total_Extra_Data_Charges', NULL), (7, 'Total_Long_Distance_Charges', NULL), (8, 'Total_Revenue', NULL)) t(slot, feature, value)
