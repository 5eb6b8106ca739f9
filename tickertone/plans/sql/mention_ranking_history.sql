WITH days AS {{daily_moods}}, weeks AS (
    SELECT as_of_date, stock_symbol, company_name, sum(n_posts)::BIGINT AS count_of_mentions
    FROM (SELECT DISTINCT date AS as_of_date FROM days) JOIN days ON date BETWEEN as_of_date - 7 AND as_of_date
    GROUP BY ALL
)
SELECT as_of_date,
       (row_number() OVER (PARTITION BY as_of_date ORDER BY count_of_mentions DESC, stock_symbol))::INT AS mention_rank,
       stock_symbol, company_name, count_of_mentions
FROM weeks
QUALIFY mention_rank <= 5
