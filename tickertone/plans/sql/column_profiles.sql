WITH cells AS (
    SELECT 'company' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM company)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'price', * FROM (SELECT COLUMNS(*)::VARCHAR FROM price)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tweet_headline', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tweet_headline)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'analysis', * FROM (SELECT COLUMNS(*)::VARCHAR FROM analysis)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows, n_rows - count(cell) AS n_nulls,
       count(DISTINCT cell) AS n_distinct
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('company', 'price', 'tweet_headline', 'analysis')
GROUP BY table_name, column_name
