WITH pairs AS (
    SELECT stock_symbol, sentiment_value AS x,
           lead(average_stock_price) OVER (PARTITION BY stock_symbol ORDER BY date)
               / nullif(average_stock_price, 0) - 1 AS y
    FROM {{daily_features}}
)
SELECT stock_symbol, count(*) AS n_pairs, avg(x) AS mean_sentiment, avg(y) AS mean_next_return,
       CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(x, y) END AS correlation
FROM pairs
WHERE x + y IS NOT NULL
GROUP BY stock_symbol
