WITH new_posts AS (FROM {{news_ingest}} UNION ALL FROM {{tweet_ingest}}), held AS (
    SELECT ticker_symbol, false AS is_new, 'bar' AS kind, NULL::TIMESTAMP AS post_time, NULL::VARCHAR AS label
    FROM price JOIN company USING (company_id)
    UNION ALL SELECT ticker_symbol, true, 'bar', NULL, NULL FROM {{price_ingest}}
    UNION ALL SELECT ticker_symbol, false, 'post', post_time, NULL FROM tweet_headline JOIN company USING (company_id)
    UNION ALL SELECT ticker_symbol, true, 'post', post_time, NULL FROM new_posts
    UNION ALL SELECT ticker_symbol, false, 'analysis', NULL, sentiment_label
              FROM analysis JOIN tweet_headline USING (tweet_id) JOIN company USING (company_id)
    UNION ALL SELECT ticker_symbol, true, 'analysis', NULL, sentiment_label FROM new_posts
), stages AS (
    SELECT unnest(if(is_new, ['after'], ['before', 'after'])) AS stage, ticker_symbol AS stock_symbol
    FROM {{merged_companies}}
)
SELECT stage, stock_symbol, count(*) FILTER (kind = 'bar') AS n_bars, count(*) FILTER (kind = 'post') AS n_posts,
       count(*) FILTER (kind = 'analysis') AS n_analyses,
       count(*) FILTER (post_time >= TIMESTAMP '2024-03-27') AS n_recent_posts,
       avg(list_position(['negative', 'neutral', 'positive'], label) - 2) AS sentiment_value
FROM stages LEFT JOIN held ON ticker_symbol = stock_symbol AND (stage = 'after' OR NOT is_new)
GROUP BY ALL
