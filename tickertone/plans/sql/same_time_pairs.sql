-- Every bar with each verdict on its company's posts of exactly its time.
SELECT b.*, v.analysis_id, v.sentiment_score
FROM {{company_bars}} b
LEFT JOIN {{post_verdicts}} v ON v.company_id = b.company_id AND v.post_time = b.bar_time
