WITH texts AS (SELECT DISTINCT ticker, published_at, headline AS content, source FROM {{news_headline_rows}})
SELECT source, count(*) AS n_stories, count(DISTINCT ticker) AS n_tickers,
       count(*) FILTER (sentiment_label = 'positive') AS n_positive,
       count(*) FILTER (sentiment_label = 'neutral') AS n_neutral,
       count(*) FILTER (sentiment_label = 'negative') AS n_negative,
       (n_positive - n_negative) / n_stories AS sentiment_value
FROM texts JOIN {{lexicon_verdicts}} USING (content)
GROUP BY source
