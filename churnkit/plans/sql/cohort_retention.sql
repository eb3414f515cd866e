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
), active AS (
    SELECT * FROM listed WHERE Customer_Status IN ('Stayed', 'Joined')
), joined AS (
    SELECT Customer_ID, CAST(month - to_months(Tenure_in_Months - 1) AS DATE) AS cohort
    FROM active a
    WHERE a.at = (SELECT min(f.at) FROM active f WHERE f.Customer_ID = a.Customer_ID) AND Tenure_in_Months >= 1
), cohorts AS (
    SELECT cohort, count(*) AS customers FROM joined
    WHERE cohort >= (SELECT min(month) FROM months) GROUP BY cohort
)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INT) AS months_since_joining, c.customers,
       (SELECT count(*) FROM joined j JOIN active a USING (Customer_ID)
        WHERE j.cohort = c.cohort AND a.month = m.month) AS active,
       (SELECT count(*) FROM joined j JOIN active a USING (Customer_ID)
        WHERE j.cohort = c.cohort AND a.month = m.month) / c.customers AS retention
FROM cohorts c JOIN months m ON m.month >= c.cohort
