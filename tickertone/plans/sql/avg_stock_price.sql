SELECT date, average_stock_price, company_name, stock_symbol FROM {{daily_prices}}
ORDER BY date, stock_symbol
