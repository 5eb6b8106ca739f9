SELECT post_time AS date, content AS tweets_news_headline, sentiment_label, sentiment_score
FROM {{post_verdicts}}
WHERE analysis_id IS NOT NULL
