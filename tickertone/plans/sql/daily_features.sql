WITH days AS (
    SELECT date, stock_symbol, sentiment_value, average_stock_price,
           avg(average_stock_price) OVER (PARTITION BY stock_symbol ORDER BY date ROWS 4 PRECEDING) AS smooth
    FROM {{daily_prices}} JOIN {{daily_moods}} USING (stock_symbol, date)
)
SELECT date, stock_symbol,
       last_value(sentiment_value IGNORE NULLS) OVER so_far AS sentiment_value,
       last_value(smooth IGNORE NULLS) OVER so_far AS moving_average,
       last_value(average_stock_price IGNORE NULLS) OVER so_far AS average_stock_price
FROM days
WINDOW so_far AS (PARTITION BY stock_symbol ORDER BY date)
