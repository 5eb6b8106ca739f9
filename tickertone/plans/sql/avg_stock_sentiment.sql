SELECT date, avg(sentiment_score) AS average_sentiment_score, company_name, ticker_symbol AS stock_symbol
FROM {{same_day_pairs}}
WHERE analysis_id IS NOT NULL
GROUP BY ALL
ORDER BY date, stock_symbol
