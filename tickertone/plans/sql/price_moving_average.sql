WITH smoothed AS (
    SELECT *, avg(average_stock_price) OVER (PARTITION BY company_id ORDER BY date ROWS 4 PRECEDING) AS smooth
    FROM {{daily_prices}}
)
SELECT stock_symbol, date, average_stock_price,
       last_value(average_stock_price IGNORE NULLS) OVER so_far AS filled_price,
       last_value(smooth IGNORE NULLS) OVER so_far AS moving_average
FROM smoothed
WINDOW so_far AS (PARTITION BY company_id ORDER BY date)
