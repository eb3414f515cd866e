SELECT count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT Customer_ID FROM subscribers)) AS duplicate_customer_ids,
  (SELECT count(*) FROM (SELECT Customer_ID FROM subscribers GROUP BY Customer_ID HAVING count(*) > 1)) AS repeated_keys
FROM subscribers
