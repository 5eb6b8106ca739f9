SELECT date, sector, avg(sentiment_score) AS average_sentiment_score, avg(close_price) AS average_price
FROM {{same_day_pairs}}
GROUP BY ALL
ORDER BY date, sector NULLS FIRST
