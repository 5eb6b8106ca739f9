WITH successes AS (
    SELECT batch_id, feed, n_rows FROM load_audit
    WHERE ok AND feed IN ('prices', 'news', 'tweets')
    QUALIFY row_number() OVER (PARTITION BY batch_id, feed ORDER BY attempt DESC) = 1
)
SELECT batch_id, run_at,
       count(*) FILTER (feed = 'prices') = 1 AS prices_ok, count(*) FILTER (feed = 'news') = 1 AS news_ok,
       count(*) FILTER (feed = 'tweets') = 1 AS tweets_ok, count(feed) = 3 AS ready,
       coalesce(sum(n_rows), 0)::BIGINT AS rows_loaded
FROM (SELECT batch_id, min(run_at) AS run_at FROM load_audit GROUP BY ALL) LEFT JOIN successes USING (batch_id)
GROUP BY batch_id, run_at
