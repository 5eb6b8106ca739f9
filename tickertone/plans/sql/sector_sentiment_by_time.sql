SELECT bar_time AS date, sector, avg(sentiment_score) AS average_sentiment_score, avg(close_price) AS average_price
FROM {{same_time_pairs}}
GROUP BY bar_time, sector
ORDER BY bar_time, sector NULLS FIRST
