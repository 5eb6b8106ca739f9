WITH days AS {{numbered_features}}
SELECT day.stock, day.date, (earlier.day_no - day.day_no + 8)::INT AS step, earlier.date AS step_date,
       earlier.sentiment_value, earlier.moving_average, day.average_stock_price AS target
FROM days day
JOIN days earlier ON earlier.stock = day.stock AND earlier.day_no BETWEEN day.day_no - 7 AND day.day_no - 1
WHERE target IS NOT NULL
QUALIFY count(earlier.sentiment_value + earlier.moving_average) OVER (PARTITION BY day.stock, day.date) = 7
