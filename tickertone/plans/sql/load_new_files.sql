SELECT 'prices' AS feed, count(*) AS n_rows, true AS ok FROM {{price_ingest}}
UNION ALL
SELECT 'news', count(*), true FROM {{news_ingest}}
UNION ALL
SELECT 'tweets', count(*), true FROM {{tweet_ingest}}
