WITH days AS (
    SELECT stock_symbol AS ticker_symbol, count(*) AS n, max(date) AS last_date FROM {{daily_features}} GROUP BY ALL
), samples AS (
    SELECT stock AS ticker_symbol, count(DISTINCT date) AS m FROM {{sequence_samples}} GROUP BY ALL
)
SELECT ticker_symbol AS stock, coalesce(n, 0) AS n_days, last_date, coalesce(m, 0) AS n_samples,
       CASE WHEN n_days = 0 THEN 'no_days' WHEN n_days <= 7 THEN 'too_short'
            WHEN n_samples = 0 THEN 'only_nulls' ELSE 'ready' END AS status
FROM company LEFT JOIN days USING (ticker_symbol) LEFT JOIN samples USING (ticker_symbol)
