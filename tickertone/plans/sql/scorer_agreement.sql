WITH pairs AS (
    SELECT stored.sentiment_label AS stored_label, fresh.sentiment_label AS new_label,
           count(*) AS n_analyses, avg(stored.sentiment_score) AS mean_stored_score
    FROM {{post_verdicts}} stored JOIN {{score_posts_lexicon}} fresh USING (tweet_id)
    WHERE polarity IS NOT NULL AND content IS NOT NULL
    GROUP BY ALL
)
SELECT stored_label, new_label, n_analyses,
       n_analyses / sum(n_analyses) OVER (PARTITION BY stored_label) AS share, mean_stored_score
FROM pairs
