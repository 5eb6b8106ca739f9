WITH cleaned AS (
    SELECT tweet_id, string_agg(word, ' ' ORDER BY place) AS joined, count(*) AS n FROM {{post_words}} GROUP BY ALL
)
SELECT tweet_id, CASE WHEN content IS NOT NULL THEN coalesce(joined, '') END AS clean_text,
       coalesce(n, 0)::INT AS n_words
FROM tweet_headline LEFT JOIN cleaned USING (tweet_id)
