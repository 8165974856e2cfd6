-- Active customers and revenue per first-purchase year (cohort) and order year.
-- Each CustomerKey is a customer; lines without a key form one cohort.
WITH customer_years AS (
    SELECT CustomerKey, year(OrderDate) AS Order_Year, SUM(Sales) AS Sales
    FROM fact_sales
    GROUP BY CustomerKey, year(OrderDate)
),
cohorts AS (
    SELECT *, MIN(Order_Year) OVER (PARTITION BY CustomerKey) AS Cohort_Year
    FROM customer_years
),
cells AS (
    SELECT Cohort_Year, Order_Year, COUNT(CustomerKey) AS Customers, ROUND(SUM(Sales), 2) AS Revenue
    FROM cohorts
    GROUP BY Cohort_Year, Order_Year
)
SELECT CAST(Cohort_Year AS BIGINT) AS Cohort_Year,
       CAST(Order_Year AS BIGINT) AS Order_Year,
       CAST(Order_Year - Cohort_Year AS BIGINT) AS Periods_Since_First,
       CAST(Customers AS BIGINT) AS Customers,
       CAST(Revenue AS DOUBLE) AS Revenue,
       CAST(ROUND(try_divide(Revenue, NULLIF(Customers, 0)), 2) AS DOUBLE) AS Avg_Revenue_per_Customer
FROM cells
ORDER BY Cohort_Year, Order_Year
