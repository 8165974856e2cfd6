-- Delay statistics per ship mode and the share of lines delivered outside the
-- promised range; a missing delay or a mode without a range is an anomaly.
WITH lines AS (
    SELECT ShipMode,
           datediff(ShipDate, OrderDate) AS Delay,
           CASE ShipMode WHEN 'Same Day' THEN 0 WHEN 'First Class' THEN 1
                         WHEN 'Second Class' THEN 2 WHEN 'Standard Class' THEN 4 END AS Expected_Min,
           CASE ShipMode WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 3
                         WHEN 'Second Class' THEN 5 WHEN 'Standard Class' THEN 7 END AS Expected_Max
    FROM fact_sales
    WHERE ShipMode IS NOT NULL
)
SELECT ShipMode,
       CAST(ROUND(try_divide(CAST(SUM(Delay) AS DECIMAL(20, 0)), NULLIF(COUNT(Delay), 0)), 2) AS DOUBLE) AS Avg_Delay_Days,
       CAST(MIN(Delay) AS BIGINT) AS Min_Delay_Days,
       CAST(MAX(Delay) AS BIGINT) AS Max_Delay_Days,
       CAST(any_value(Expected_Min) AS BIGINT) AS Expected_Min,
       CAST(any_value(Expected_Max) AS BIGINT) AS Expected_Max,
       CAST(count_if(Delay IS NULL OR Expected_Min IS NULL OR Delay NOT BETWEEN Expected_Min AND Expected_Max) AS BIGINT) AS Anomalies,
       CAST(ROUND(CAST(count_if(Delay IS NULL OR Expected_Min IS NULL OR Delay NOT BETWEEN Expected_Min AND Expected_Max) AS DECIMAL(20, 0)) * 100 / COUNT(*), 3) AS DOUBLE) AS Anomaly_pct
FROM lines
GROUP BY ShipMode
ORDER BY Anomaly_pct DESC, ShipMode
