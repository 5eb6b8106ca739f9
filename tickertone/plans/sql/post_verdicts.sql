-- Every post once per analysis, or once if it has none.
SELECT t.*, t.post_time::DATE AS date, a.analysis_id, a.sentiment_score, a.sentiment_label,
       list_position(['negative', 'neutral', 'positive'], a.sentiment_label) - 2 AS polarity
FROM tweet_headline t LEFT JOIN analysis a USING (tweet_id)
