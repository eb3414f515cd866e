WITH months AS (
    SELECT month, row_number() OVER (ORDER BY month) AS at
    FROM (SELECT DISTINCT CAST(date_trunc('month', exported_on) AS DATE) AS month FROM monthly_exports)
), newest AS (
    SELECT DISTINCT e.*, CAST(date_trunc('month', exported_on) AS DATE) AS month
    FROM monthly_exports e
    WHERE trim(Customer_ID) <> ''
      AND NOT EXISTS (
        SELECT 1 FROM monthly_exports l
        WHERE l.Customer_ID = e.Customer_ID AND l.loaded_at > e.loaded_at
          AND date_trunc('month', l.exported_on) = date_trunc('month', e.exported_on))
), listed AS (
    SELECT n.*, m.at FROM newest n JOIN months m USING (month)
    WHERE (SELECT count(*) FROM newest o WHERE o.Customer_ID = n.Customer_ID AND o.month = n.month) = 1
), starts AS (
    SELECT l.* FROM listed l
    WHERE NOT EXISTS (
        SELECT 1 FROM listed p WHERE p.Customer_ID = l.Customer_ID AND p.at = l.at - 1
          AND (p.State, p.Contract, p.Value_Deal, p.Payment_Method, p.Monthly_Charge, p.Customer_Status)
              IS NOT DISTINCT FROM (l.State, l.Contract, l.Value_Deal, l.Payment_Method, l.Monthly_Charge, l.Customer_Status))
), ends AS (
    SELECT s.*, (
        SELECT min(g.at) FROM months g
        WHERE g.at > s.at AND (
            EXISTS (SELECT 1 FROM starts n WHERE n.Customer_ID = s.Customer_ID AND n.at = g.at)
            OR NOT EXISTS (SELECT 1 FROM listed n WHERE n.Customer_ID = s.Customer_ID AND n.at = g.at))) AS until
    FROM starts s
)
SELECT Customer_ID, e.month AS valid_from, m.month AS valid_to,
       State, Contract, Value_Deal, Payment_Method, Monthly_Charge, Customer_Status
FROM ends e LEFT JOIN months m ON m.at = e.until
