SELECT bar_time AS date, sum(volume)::BIGINT AS trading_volume, count(tweet_id) AS number_of_tweets_news
FROM price LEFT JOIN tweet_headline ON post_time = bar_time
GROUP BY ALL
ORDER BY trading_volume DESC NULLS FIRST, date
