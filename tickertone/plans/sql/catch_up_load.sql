WITH day_of_news AS (
    WITH shown AS (SELECT * FROM {{archived_headlines}} WHERE post_time >= fetched_at - INTERVAL 24 HOUR)
    SELECT * FROM {{appended_posts}}
), day_of_tweets AS (
    WITH shown AS (
        SELECT sheet_id AS document_id, stock_name AS ticker_symbol, mock_time AS post_time, tweet AS content
        FROM {{tweet_sheet_rows}} JOIN tweet_sheets USING (sheet_id)
        WHERE tweet IS NOT NULL AND mock_time BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at
    )
    SELECT * FROM {{appended_posts}}
), scheduled AS (
    SELECT 'prices' AS feed, ticker_symbol, bar_time AS row_time FROM {{price_ingest}}
    UNION ALL SELECT 'news', ticker_symbol, post_time FROM {{news_ingest}}
    UNION ALL SELECT 'tweets', ticker_symbol, post_time FROM {{tweet_ingest}}
), within_a_day AS (
    SELECT 'prices' AS feed, ticker_symbol, bar_time AS row_time FROM {{intraday_bar_ingest}}
    UNION ALL SELECT 'news', ticker_symbol, post_time FROM day_of_news
    UNION ALL SELECT 'tweets', ticker_symbol, post_time FROM day_of_tweets
), gained AS (
    SELECT feed, ticker_symbol, NULL::TIMESTAMP AS recovered FROM scheduled
    UNION ALL (FROM within_a_day EXCEPT ALL FROM scheduled)
)
SELECT feed, ticker_symbol, count(*) - count(recovered) AS n_scheduled, count(recovered) AS n_recovered,
       min(recovered) AS first_recovered, max(recovered) AS last_recovered
FROM gained GROUP BY ALL
