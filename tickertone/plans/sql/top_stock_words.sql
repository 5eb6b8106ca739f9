SELECT * FROM {{word_frequencies}}
WHERE stock_symbol = (
    SELECT first(stock_symbol ORDER BY count_of_mentions DESC, stock_symbol) FROM {{top_mentioned_stocks}}
)
