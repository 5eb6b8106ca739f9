-- The followed tickers' posts in the relation shown: a post's n-th copy if any document has one.
SELECT DISTINCT ticker_symbol, post_time, content,
       row_number() OVER (PARTITION BY document_id, ticker_symbol, post_time, content) AS copy_no
FROM shown
WHERE ticker_symbol IN {{followed_tickers}}
