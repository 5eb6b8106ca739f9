SELECT bar_time AS date, avg(close_price) AS average_stock_price, company_name
FROM price JOIN company USING (company_id)
GROUP BY ALL
ORDER BY date, company_name
