-- Every content word of every post, with its place in the post.
WITH listed AS (SELECT tweet_id, company_id, {{words_of_content}} AS words FROM tweet_headline)
SELECT *
FROM (SELECT tweet_id, company_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed)
ANTI JOIN stop_words USING (word)
