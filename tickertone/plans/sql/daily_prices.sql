SELECT company_id, company_name, ticker_symbol AS stock_symbol, date, count(*) AS n_bars,
       avg(close_price) AS average_stock_price, sum(volume)::BIGINT AS trading_volume
FROM {{company_bars}}
GROUP BY ALL
