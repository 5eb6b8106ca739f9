SELECT date, stock_symbol, company_name, sentiment_value
FROM {{daily_moods}}
QUALIFY date >= max(date) OVER (PARTITION BY company_id) - 29
