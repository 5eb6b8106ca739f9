WITH stored AS (
    SELECT tweet_id, company_id, date, sum(polarity) AS total, count(polarity) AS n
    FROM {{post_verdicts}}
    GROUP BY ALL
), fresh AS (
    SELECT tweet_id, list_position(['negative', 'neutral', 'positive'], sentiment_label) - 2 AS polarity
    FROM {{score_posts_lexicon}}
    WHERE sentiment_label IS NOT NULL
)
SELECT ticker_symbol AS stock_symbol, date, count(*) AS n_posts,
       sum(total) / sum(n) AS sentiment_before,
       sum(coalesce(polarity, total)) / sum(if(polarity IS NULL, n, 1)) AS sentiment_after
FROM stored JOIN company USING (company_id) LEFT JOIN fresh USING (tweet_id)
GROUP BY ALL
