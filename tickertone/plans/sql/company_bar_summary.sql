SELECT ticker_symbol, company_name, sector, count(price_id) AS n_bars, sum(volume)::BIGINT AS total_volume,
       sum(close_price)::DECIMAL(22, 2) AS total_close, min(bar_time) AS first_bar_time, max(bar_time) AS last_bar_time
FROM company LEFT JOIN price USING (company_id)
GROUP BY ALL
