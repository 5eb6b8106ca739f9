SELECT date, company_id, company_name, sentiment_value FROM {{daily_moods}}
