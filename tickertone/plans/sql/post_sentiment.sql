SELECT * REPLACE (date::DATE AS date) FROM {{post_sentiment_by_time}}
