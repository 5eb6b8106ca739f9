WITH bars AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (ticker_symbol IS NULL) AS bar_without_company,
           count(*) - count(DISTINCT (company_id, bar_time)) AS bar_repeated,
           count(*) FILTER (close_price IS NULL) AS bar_without_close
    FROM price LEFT JOIN company USING (company_id)
), posts AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (ticker_symbol IS NULL) AS post_without_company,
           count(*) - count(DISTINCT (company_id, post_time, content)) AS post_repeated,
           count(*) FILTER (n IS NULL) AS post_without_analysis,
           count(*) FILTER (n >= 2) AS post_many_analyses
    FROM tweet_headline LEFT JOIN company USING (company_id)
    LEFT JOIN (SELECT tweet_id, count(*) AS n FROM analysis GROUP BY ALL) USING (tweet_id)
), analyses AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (post_time IS NULL) AS analysis_without_post,
           count(*) - count(*) FILTER (sentiment_label IN ('positive', 'neutral', 'negative')) AS analysis_bad_label,
           count(*) - count(*) FILTER (sentiment_score BETWEEN 0 AND 1) AS analysis_bad_score
    FROM analysis LEFT JOIN tweet_headline USING (tweet_id)
)
SELECT check_name, n_checked, n_failed
FROM (SELECT * FROM bars UNION ALL BY NAME SELECT * FROM posts UNION ALL BY NAME SELECT * FROM analyses)
UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE (n_checked))))
