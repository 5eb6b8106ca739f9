SELECT tweet_id, sentiment_score, sentiment_label
FROM {{score_posts_lexicon}} ANTI JOIN analysis USING (tweet_id)
WHERE sentiment_label IS NOT NULL
