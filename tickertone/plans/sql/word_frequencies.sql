WITH counts AS (
    SELECT ticker_symbol AS stock_symbol, word, count(*) AS frequency
    FROM {{post_words}} JOIN company USING (company_id)
    GROUP BY ALL
)
SELECT *, frequency / max(frequency) OVER (PARTITION BY stock_symbol) AS weight
FROM counts
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY frequency DESC, word) <= 200
