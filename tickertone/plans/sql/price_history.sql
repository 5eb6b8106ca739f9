SELECT price.* FROM price JOIN company USING (company_id) WHERE ticker_symbol = 'ZQVO'
ORDER BY bar_time DESC, price_id
