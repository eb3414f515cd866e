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
)
SELECT m.month, p.Contract, count(*) AS at_risk,
       count(*) FILTER (c.Customer_Status = 'Churned') AS churned,
       count(*) FILTER (c.Customer_Status IS NULL OR c.Customer_Status NOT IN ('Churned', 'Stayed', 'Joined')) AS unknown,
       count(*) FILTER (c.Customer_Status = 'Churned')
         / nullif(count(*) FILTER (c.Customer_Status IN ('Churned', 'Stayed', 'Joined')), 0) AS churn_rate
FROM listed p JOIN months m ON m.at = p.at + 1
LEFT JOIN listed c ON c.Customer_ID = p.Customer_ID AND c.at = m.at
WHERE p.Customer_Status IN ('Stayed', 'Joined')
GROUP BY m.month, p.Contract
