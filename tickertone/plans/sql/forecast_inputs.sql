SELECT stock, arg_max(forecast_date, date) OVER (PARTITION BY stock) AS forecast_date,
       (day_no - n_days + 7)::INT AS step, date AS step_date, sentiment_value, moving_average
FROM {{numbered_features}}
WHERE step >= 1
QUALIFY count(sentiment_value + moving_average) OVER (PARTITION BY stock) = 7
