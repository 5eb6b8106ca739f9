SELECT * FROM price
QUALIFY company_id IS NULL OR price_id = max(price_id) OVER (PARTITION BY company_id, bar_time)
