SELECT company_id, company_name, ticker_symbol AS stock_symbol, date,
       count(DISTINCT tweet_id) AS n_posts, avg(polarity) AS sentiment_value
FROM {{post_verdicts}} JOIN company USING (company_id)
GROUP BY ALL
