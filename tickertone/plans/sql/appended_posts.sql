WITH held AS (
    SELECT ticker_symbol, post_time, content,
           row_number() OVER (PARTITION BY ticker_symbol, post_time, content) AS copy_no
    FROM tweet_headline JOIN company USING (company_id)
), texts AS (SELECT * FROM {{due_posts}} EXCEPT SELECT * FROM held)
SELECT ticker_symbol, post_time, content, sentiment_label, sentiment_score
FROM texts JOIN {{lexicon_verdicts}} USING (content)
