SELECT *, bar_time::DATE AS date FROM price JOIN company USING (company_id)
