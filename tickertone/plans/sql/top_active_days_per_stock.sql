SELECT p.stock_symbol AS stock,
       (row_number() OVER (PARTITION BY company_id ORDER BY trading_volume DESC, date))::INT AS day_rank,
       date, trading_volume, coalesce(n_posts, 0) AS number_of_tweets_news, sentiment_value
FROM {{daily_prices}} p LEFT JOIN {{daily_moods}} USING (company_id, date)
WHERE trading_volume IS NOT NULL
QUALIFY day_rank <= 5
