SELECT page_id AS document_id, fetched_at, ticker AS ticker_symbol, published_at AS post_time, headline AS content
FROM {{news_table_rows}}
WHERE is_valid
