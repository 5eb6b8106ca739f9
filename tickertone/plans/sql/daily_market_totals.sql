WITH days AS (
    SELECT bar_time::DATE AS date, sum(volume)::BIGINT AS trading_volume, count(*) AS n_bars FROM price GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM tweet_headline WHERE post_time::DATE = date) AS number_of_tweets_news
FROM days
ORDER BY trading_volume DESC NULLS FIRST, date
