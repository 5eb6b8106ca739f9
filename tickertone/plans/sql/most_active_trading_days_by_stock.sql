SELECT date, ticker_symbol AS stock, company_name,
       sum(volume)::BIGINT AS trading_volume, count(tweet_id) AS number_of_tweets_news
FROM {{company_bars}} b LEFT JOIN tweet_headline t ON t.company_id = b.company_id AND post_time::DATE = date
GROUP BY ALL
ORDER BY trading_volume DESC NULLS FIRST, date, stock
