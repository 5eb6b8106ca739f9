WITH texts AS (SELECT * FROM tweet_headline)
SELECT tweet_id, sentiment_label, sentiment_score FROM texts LEFT JOIN {{lexicon_verdicts}} USING (content)
