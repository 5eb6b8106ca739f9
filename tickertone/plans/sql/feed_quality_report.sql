WITH landed AS (
    SELECT 'prices' AS feed, fetched_at, bar_time AS timed FROM {{timed_bars}} WHERE bar_interval = '1h'
    UNION ALL
    SELECT 'news', fetched_at, if(is_valid, published_at, NULL) FROM {{news_table_rows}}
    UNION ALL
    SELECT 'tweets', fetched_at, if(tweet IS NULL, NULL, mock_time)
    FROM {{tweet_sheet_rows}} JOIN tweet_sheets USING (sheet_id)
)
SELECT feed, time_bucket(INTERVAL 8 HOUR, fetched_at) AS run_at, count(*) AS n_rows,
       count(*) FILTER (timed IS NULL) AS n_malformed,
       count(*) FILTER (timed < fetched_at - INTERVAL 8 HOUR) AS n_late,
       count(*) FILTER (timed BETWEEN fetched_at - INTERVAL 8 HOUR AND fetched_at) AS n_on_time,
       count(*) FILTER (timed > fetched_at) AS n_future
FROM landed
GROUP BY ALL
