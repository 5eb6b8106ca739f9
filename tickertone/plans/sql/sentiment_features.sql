SELECT date, stock_symbol, company_name, sentiment_value, average_stock_price
FROM {{daily_features}} JOIN company ON ticker_symbol = stock_symbol
