WITH previous AS (
    SELECT stock_symbol AS stock, date, lag(average_stock_price) OVER (PARTITION BY stock_symbol ORDER BY date) AS guess
    FROM {{daily_features}}
)
SELECT stock, count(*) AS n_test, avg(abs(target - guess)) AS mae, avg((target - guess) ** 2) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN n_test = 1 THEN NULL WHEN max(target) - min(target) < 1e-9 THEN (rmse < 1e-9)::DOUBLE
            ELSE 1 - mse / var_pop(target) END AS r2
FROM {{chronological_split}} JOIN previous USING (stock, date)
WHERE split = 'test'
GROUP BY stock
