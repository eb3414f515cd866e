SELECT Customer_ID, Customer_Status, CASE WHEN Customer_Status = 'Churned' THEN 1 ELSE 0 END::INTEGER AS label
FROM subscribers
