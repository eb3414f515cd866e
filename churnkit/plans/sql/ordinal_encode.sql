WITH f AS (SELECT * REPLACE (COALESCE(Value_Deal, 'None') AS Value_Deal, COALESCE(Multiple_Lines, 'No') AS Multiple_Lines,
  COALESCE(Internet_Type, 'None') AS Internet_Type, COALESCE(Online_Security, 'No') AS Online_Security,
  COALESCE(Online_Backup, 'No') AS Online_Backup, COALESCE(Device_Protection_Plan, 'No') AS Device_Protection_Plan,
  COALESCE(Premium_Support, 'No') AS Premium_Support, COALESCE(Streaming_TV, 'No') AS Streaming_TV,
  COALESCE(Streaming_Movies, 'No') AS Streaming_Movies, COALESCE(Streaming_Music, 'No') AS Streaming_Music,
  COALESCE(Unlimited_Data, 'No') AS Unlimited_Data) FROM subscribers WHERE Customer_Status IN ('Churned','Stayed'))
SELECT Customer_ID, (CASE WHEN Gender IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Gender) FROM f g WHERE g.Gender < f.Gender) END)::INTEGER AS Gender, (CASE WHEN Married IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Married) FROM f g WHERE g.Married < f.Married) END)::INTEGER AS Married, (CASE WHEN State IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.State) FROM f g WHERE g.State < f.State) END)::INTEGER AS State, (CASE WHEN Value_Deal IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Value_Deal) FROM f g WHERE g.Value_Deal < f.Value_Deal) END)::INTEGER AS Value_Deal, (CASE WHEN Phone_Service IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Phone_Service) FROM f g WHERE g.Phone_Service < f.Phone_Service) END)::INTEGER AS Phone_Service, (CASE WHEN Multiple_Lines IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Multiple_Lines) FROM f g WHERE g.Multiple_Lines < f.Multiple_Lines) END)::INTEGER AS Multiple_Lines, (CASE WHEN Internet_Service IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Internet_Service) FROM f g WHERE g.Internet_Service < f.Internet_Service) END)::INTEGER AS Internet_Service, (CASE WHEN Internet_Type IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Internet_Type) FROM f g WHERE g.Internet_Type < f.Internet_Type) END)::INTEGER AS Internet_Type, (CASE WHEN Online_Security IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Online_Security) FROM f g WHERE g.Online_Security < f.Online_Security) END)::INTEGER AS Online_Security, (CASE WHEN Online_Backup IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Online_Backup) FROM f g WHERE g.Online_Backup < f.Online_Backup) END)::INTEGER AS Online_Backup, (CASE WHEN Device_Protection_Plan IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Device_Protection_Plan) FROM f g WHERE g.Device_Protection_Plan < f.Device_Protection_Plan) END)::INTEGER AS Device_Protection_Plan, (CASE WHEN Premium_Support IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Premium_Support) FROM f g WHERE g.Premium_Support < f.Premium_Support) END)::INTEGER AS Premium_Support, (CASE WHEN Streaming_TV IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Streaming_TV) FROM f g WHERE g.Streaming_TV < f.Streaming_TV) END)::INTEGER AS Streaming_TV, (CASE WHEN Streaming_Movies IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Streaming_Movies) FROM f g WHERE g.Streaming_Movies < f.Streaming_Movies) END)::INTEGER AS Streaming_Movies, (CASE WHEN Streaming_Music IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Streaming_Music) FROM f g WHERE g.Streaming_Music < f.Streaming_Music) END)::INTEGER AS Streaming_Music, (CASE WHEN Unlimited_Data IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Unlimited_Data) FROM f g WHERE g.Unlimited_Data < f.Unlimited_Data) END)::INTEGER AS Unlimited_Data, (CASE WHEN Contract IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Contract) FROM f g WHERE g.Contract < f.Contract) END)::INTEGER AS Contract, (CASE WHEN Paperless_Billing IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Paperless_Billing) FROM f g WHERE g.Paperless_Billing < f.Paperless_Billing) END)::INTEGER AS Paperless_Billing, (CASE WHEN Payment_Method IS NULL THEN NULL ELSE (SELECT count(DISTINCT g.Payment_Method) FROM f g WHERE g.Payment_Method < f.Payment_Method) END)::INTEGER AS Payment_Method
FROM f
