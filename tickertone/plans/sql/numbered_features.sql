SELECT stock_symbol AS stock, * EXCLUDE (stock_symbol),
       row_number() OVER (PARTITION BY stock_symbol ORDER BY date) AS day_no,
       count(*) OVER (PARTITION BY stock_symbol) AS n_days,
       date + [1, 1, 1, 1, 3, 3, 2][isodow(date)] AS forecast_date
FROM {{daily_features}}
