SELECT bar_time AS date, avg(sentiment_score) AS average_sentiment_score, company_name
FROM {{same_time_pairs}}
WHERE analysis_id IS NOT NULL
GROUP BY bar_time, company_name
ORDER BY bar_time, company_name
