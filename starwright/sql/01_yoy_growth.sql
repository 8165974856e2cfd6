-- Revenue of each product category per order year beside that of its previous year with sales.
-- Facts are summed per product first, so the join to products sees few rows.
FROM fact_sales
|> WHERE OrderDate IS NOT NULL AND ProductKey IS NOT NULL
|> AGGREGATE sum(Sales) AS amount GROUP BY ProductKey, year(OrderDate) AS sold_in
|> JOIN dim_products USING (ProductKey)
|> AGGREGATE round(sum(amount), 2) AS amount GROUP BY Category, sold_in
|> EXTEND lag(amount) OVER (PARTITION BY Category ORDER BY sold_in) AS earlier
|> SELECT CAST(sold_in AS BIGINT) AS Year,
          Category,
          CAST(amount AS DOUBLE) AS Revenue,
          CAST(earlier AS DOUBLE) AS Prev_Revenue,
          CAST(round(try_divide(100 * (amount - earlier), earlier), 2) AS DOUBLE) AS yoy_pct
|> ORDER BY Category, Year
