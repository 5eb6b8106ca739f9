SELECT 'company' AS table_name, count(*) AS n_added, count(*) AS n_rows FROM company
UNION ALL SELECT 'price', count(*), count(*) FROM price
UNION ALL SELECT 'tweet_headline', count(*), count(*) FROM tweet_headline
UNION ALL SELECT 'analysis', count(*), count(*) FROM analysis
