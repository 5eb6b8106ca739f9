WITH priced AS (SELECT * FROM {{daily_prices}} WHERE average_stock_price IS NOT NULL),
looked_up AS (
    SELECT forecast_id, stock, published_at, forecast_date,
           CASE WHEN isfinite(predicted) THEN predicted END AS predicted,
           (SELECT average_stock_price FROM priced WHERE stock_symbol = stock AND date = forecast_date) AS actual,
           (SELECT arg_max(average_stock_price, date) FROM priced WHERE stock_symbol = stock AND date < forecast_date) AS previous_price
    FROM published_forecasts
), judged AS (
    SELECT *, CASE WHEN predicted IS NULL THEN 'invalid'
                   WHEN actual IS NULL OR previous_price IS NULL THEN 'no_price'
                   WHEN EXISTS (FROM {{company_bars}} WHERE ticker_symbol = stock AND date = forecast_date AND bar_time <= published_at) THEN 'late'
                   ELSE 'graded' END AS status
    FROM looked_up
)
SELECT *, if(status = 'graded', predicted - actual, NULL) AS forecast_error,
       if(status = 'graded', previous_price - actual, NULL) AS baseline_error,
       abs(forecast_error) < abs(baseline_error) - 1e-9 AS beats_baseline
FROM judged
