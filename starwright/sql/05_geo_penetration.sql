-- How each state sells: orders, revenue, mean line value, share of all sales, rank in its region,
-- and whether it sells often but cheaply or seldom but dearly, against the median state.
WITH order_places AS (
    FROM fact_sales
    |> AGGREGATE sum(Sales) AS amount, count(Sales) AS priced GROUP BY GeoKey, OrderID
    |> JOIN dim_geography USING (GeoKey)
),
per_state AS (
    FROM order_places
    |> AGGREGATE count(DISTINCT OrderID) AS placed, sum(amount) AS exact, sum(priced) AS priced
       GROUP BY Region, State
    |> EXTEND round(exact, 2) AS amount
),
typical AS (
    FROM per_state |> AGGREGATE median(placed) AS placed, median(CAST(amount AS DOUBLE)) AS amount
)
FROM per_state
|> SELECT Region, State,
          CAST(placed AS BIGINT) AS Orders,
          CAST(amount AS DOUBLE) AS Revenue,
          CAST(round(exact / priced, 2) AS DOUBLE) AS Avg_Order_Value,
          CAST(round(try_divide(100 * amount, (SELECT sum(Sales) FROM fact_sales)), 2) AS DOUBLE)
              AS National_Revenue_Pct,
          CAST(rank() OVER (PARTITION BY Region ORDER BY amount DESC) AS BIGINT) AS Revenue_Rank
|> EXTEND CASE WHEN Orders >= (SELECT placed FROM typical) AND Revenue <= (SELECT amount FROM typical)
               THEN 'High Volume Low Ticket'
               WHEN Orders <= (SELECT placed FROM typical) AND Revenue >= (SELECT amount FROM typical)
               THEN 'Low Volume High Ticket'
               ELSE 'Other' END AS Segment
|> ORDER BY Region, Revenue_Rank
