SELECT Customer_Status, count(*) AS total_count,
  CAST(sum(CAST(Total_Revenue AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_revenue,
  sum(CAST(Total_Revenue AS DECIMAL(18,2)))::DOUBLE * 100.0
    / (SELECT sum(CAST(Total_Revenue AS DECIMAL(18,2))) FROM subscribers)::DOUBLE AS percentage_revenue
FROM subscribers GROUP BY Customer_Status
