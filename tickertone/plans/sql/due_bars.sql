-- The last fetched version of every sound bar within its lookback. Prices pass through text so
-- that a half cent is judged by its decimal digits.
SELECT bar_interval, ticker AS ticker_symbol, bar_time,
       TRY_CAST(open_price::VARCHAR AS DECIMAL(12, 2)) AS open_price,
       TRY_CAST(close_price::VARCHAR AS DECIMAL(12, 2)) AS close_price,
       TRY_CAST(high_price::VARCHAR AS DECIMAL(12, 2)) AS high_price,
       TRY_CAST(low_price::VARCHAR AS DECIMAL(12, 2)) AS low_price, volume
FROM {{timed_bars}}
WHERE ticker IN {{followed_tickers}} AND NOT overflows
  AND bar_time BETWEEN fetched_at - to_hours(if(bar_interval = '1h', 8, 24)) AND fetched_at
QUALIFY row_number() OVER (PARTITION BY bar_interval, ticker, bar_time ORDER BY fetched_at DESC, row_no DESC) = 1
