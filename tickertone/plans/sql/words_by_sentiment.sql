WITH labels AS (
    SELECT DISTINCT tweet_id, sentiment_label FROM {{post_verdicts}} WHERE polarity IS NOT NULL
), counts AS (
    SELECT ticker_symbol AS stock_symbol, sentiment_label, word, count(*) AS frequency
    FROM {{post_words}} JOIN company USING (company_id) JOIN labels USING (tweet_id)
    GROUP BY ALL
)
SELECT *, frequency / max(frequency) OVER (PARTITION BY stock_symbol, sentiment_label) AS weight
FROM counts
QUALIFY row_number() OVER (PARTITION BY stock_symbol, sentiment_label ORDER BY frequency DESC, word) <= 200
