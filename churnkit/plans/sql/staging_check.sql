SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT Customer_ID FROM subscribers WHERE Customer_ID IS NOT NULL)) AS n_customers,
  count(*) - count(Customer_ID) AS null_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT Customer_ID FROM subscribers WHERE Customer_ID IS NOT NULL)) AND count(*) = count(Customer_ID)
    AS customer_id_is_unique
FROM subscribers
