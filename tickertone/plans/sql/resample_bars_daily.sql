SELECT ticker_symbol AS stock_symbol, bar_time::DATE AS date,
       arg_min(open_price, bar_time) AS open_price, arg_max(close_price, bar_time) AS close_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       sum(volume)::BIGINT AS volume, count(*) AS n_bars
FROM {{remove_repeated_bars}} JOIN company USING (company_id)
GROUP BY ALL
