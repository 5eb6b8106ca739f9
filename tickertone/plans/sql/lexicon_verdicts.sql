-- The word model's verdict on each different content of the relation texts.
WITH different AS (
    SELECT DISTINCT content FROM texts WHERE content IS NOT NULL
), totals AS (
    SELECT content, coalesce(sum(positive_weight), 0) AS up, coalesce(sum(neutral_weight), 0) AS flat,
           coalesce(sum(negative_weight), 0) AS down, greatest(up, flat, down) AS best
    FROM different
    LEFT JOIN (SELECT content, unnest({{words_of_content}}) AS word FROM different) USING (content)
    LEFT JOIN sentiment_lexicon USING (word)
    GROUP BY content
)
SELECT content,
       CASE WHEN flat = best THEN 'neutral' WHEN up = best THEN 'positive' ELSE 'negative' END AS sentiment_label,
       1 / (exp(up - best) + exp(flat - best) + exp(down - best)) AS sentiment_score
FROM totals
