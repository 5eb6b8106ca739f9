WITH bars AS (
    SELECT * FROM price WHERE close_price IS NOT NULL
    QUALIFY price_id = max(price_id) OVER (PARTITION BY company_id, bar_time)
)
SELECT tweet_id, ticker_symbol AS stock_symbol, post_time, price_id, bar_time, close_price
FROM tweet_headline t
JOIN company c ON c.company_id = t.company_id
ASOF LEFT JOIN bars b ON b.company_id = t.company_id AND t.post_time >= b.bar_time
