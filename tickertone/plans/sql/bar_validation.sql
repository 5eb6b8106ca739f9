SELECT ticker, fetched_at, bar_interval, row_no, datetime_text,
       CASE WHEN length(ticker) > 10 THEN 'ticker_too_long' WHEN company_id IS NULL THEN 'unknown_company'
            WHEN bar_time IS NULL THEN 'bad_time' WHEN overflows THEN 'price_overflow' END AS reason
FROM {{timed_bars}} LEFT JOIN company ON ticker_symbol = ticker
WHERE reason IS NOT NULL
