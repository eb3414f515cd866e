SELECT Customer_ID, COALESCE(Contract = 'Month-to-Month', FALSE) AS month_to_month,
  COALESCE(Tenure_in_Months < 6, FALSE) AS short_tenure
FROM subscribers
