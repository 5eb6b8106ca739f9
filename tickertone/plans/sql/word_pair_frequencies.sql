WITH phrases AS (
    SELECT company_id, word || ' ' || lead(word) OVER (PARTITION BY tweet_id ORDER BY place) AS phrase
    FROM {{post_words}}
), counts AS (
    SELECT ticker_symbol AS stock_symbol, phrase, count(*) AS frequency
    FROM phrases JOIN company USING (company_id)
    WHERE phrase IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM counts
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY frequency DESC, phrase) <= 200
