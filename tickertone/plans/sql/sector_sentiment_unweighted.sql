WITH prices AS (
    SELECT date, sector, count(DISTINCT company_id) AS n_companies, avg(close_price) AS average_price
    FROM {{company_bars}}
    GROUP BY ALL
), moods AS (
    SELECT date, sector, avg(sentiment_score) AS average_sentiment_score, avg(polarity) AS sentiment_value
    FROM {{post_verdicts}} JOIN (SELECT DISTINCT company_id, date, sector FROM {{company_bars}}) USING (company_id, date)
    GROUP BY ALL
)
SELECT p.date, p.sector, n_companies, average_sentiment_score, sentiment_value, average_price
FROM prices p LEFT JOIN moods m ON m.date = p.date AND m.sector IS NOT DISTINCT FROM p.sector
