-- Every bar with each verdict on its company's posts of that day.
SELECT b.*, v.analysis_id, v.sentiment_score
FROM {{company_bars}} b LEFT JOIN {{post_verdicts}} v USING (company_id, date)
