SELECT page_id, row_pos, ticker, published_at, headline, source FROM {{news_table_rows}} WHERE is_valid
