SELECT * EXCLUDE (bar_interval)
FROM {{due_bars}} ANTI JOIN {{company_bars}} USING (ticker_symbol, bar_time)
WHERE bar_interval = '5m'
