WITH texts AS (SELECT *, tweet AS content FROM {{tweet_sheet_rows}})
SELECT sheet_id, row_no, strftime(original_time, '%b-%d-%y %H:%M') AS date, tweet, stock_name, company_name,
       sentiment_label, sentiment_score
FROM texts JOIN {{lexicon_verdicts}} USING (content)
