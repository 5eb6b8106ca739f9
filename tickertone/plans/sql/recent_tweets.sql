SELECT sheet_id AS document_id, stock_name AS ticker_symbol, mock_time AS post_time, tweet AS content
FROM {{tweet_sheet_rows}} JOIN tweet_sheets USING (sheet_id)
WHERE tweet IS NOT NULL AND mock_time BETWEEN fetched_at - INTERVAL 8 HOUR AND fetched_at
