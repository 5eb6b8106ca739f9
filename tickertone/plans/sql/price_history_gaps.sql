WITH traded AS (SELECT DISTINCT company_id, ticker_symbol, date FROM {{company_bars}} WHERE close_price IS NOT NULL),
spans AS (SELECT company_id, ticker_symbol, min(date) AS first_traded, max(date) AS last_traded FROM traded GROUP BY ALL),
market AS (SELECT date FROM traded GROUP BY date HAVING 2 * count(*) > (SELECT count(*) FROM spans)),
grid AS (
    SELECT s.*, m.date, t.date IS NULL AS is_missed,
           count(t.date) OVER (PARTITION BY s.company_id ORDER BY m.date) AS days_traded,
           (SELECT count(*) FROM tweet_headline p WHERE p.company_id = s.company_id AND post_time::DATE = m.date) AS n_posts
    FROM spans s JOIN market m ON m.date > first_traded
    LEFT JOIN traded t ON t.company_id = s.company_id AND t.date = m.date
)
SELECT ticker_symbol AS stock_symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_days,
       sum(n_posts)::BIGINT AS n_posts, max(last_traded) < max(date) AS is_open
FROM grid WHERE is_missed
GROUP BY ticker_symbol, days_traded
