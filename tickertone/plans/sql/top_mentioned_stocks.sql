SELECT stock_symbol, company_name, sum(n_posts)::BIGINT AS count_of_mentions
FROM {{daily_moods}}
WHERE date >= DATE '2024-04-03' - 7
GROUP BY ALL
ORDER BY count_of_mentions DESC, stock_symbol
