SELECT date, p.stock_symbol AS stock, p.company_name, trading_volume, n_bars,
       coalesce(n_posts, 0) AS number_of_tweets_news
FROM {{daily_prices}} p LEFT JOIN {{daily_moods}} USING (company_id, date)
