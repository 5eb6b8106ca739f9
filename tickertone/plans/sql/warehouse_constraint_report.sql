WITH companies AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (company_id IS NULL OR company_name IS NULL OR ticker_symbol IS NULL) AS company_incomplete,
           count(*) FILTER (company_id IS NOT NULL AND same_id > 1) AS company_id_not_unique,
           count(*) FILTER (ticker_symbol IS NOT NULL AND same_ticker > 1) AS ticker_not_unique,
           count(*) FILTER (length(ticker_symbol) > 10 OR length(company_name) > 255 OR length(sector) > 100)
               AS company_text_too_long
    FROM (SELECT *, count(*) OVER (PARTITION BY company_id) AS same_id,
                 count(*) OVER (PARTITION BY ticker_symbol) AS same_ticker FROM company)
), bars AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (price_id IS NULL OR bar_time IS NULL) AS bar_incomplete,
           count(*) FILTER (price_id IS NOT NULL AND same_id > 1) AS bar_id_not_unique,
           count(company_id) FILTER (NOT is_linked) AS bar_unknown_company
    FROM (SELECT *, count(*) OVER (PARTITION BY price_id) AS same_id,
                 EXISTS (FROM company c WHERE c.company_id = p.company_id) AS is_linked FROM price p)
), posts AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (tweet_id IS NULL OR post_time IS NULL) AS post_incomplete,
           count(*) FILTER (tweet_id IS NOT NULL AND same_id > 1) AS post_id_not_unique,
           count(company_id) FILTER (NOT is_linked) AS post_unknown_company
    FROM (SELECT *, count(*) OVER (PARTITION BY tweet_id) AS same_id,
                 EXISTS (FROM company c WHERE c.company_id = t.company_id) AS is_linked FROM tweet_headline t)
), analyses AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (analysis_id IS NULL) AS analysis_incomplete,
           count(*) FILTER (analysis_id IS NOT NULL AND same_id > 1) AS analysis_id_not_unique,
           count(tweet_id) FILTER (NOT is_linked) AS analysis_unknown_post
    FROM (SELECT *, count(*) OVER (PARTITION BY analysis_id) AS same_id,
                 EXISTS (FROM tweet_headline t WHERE t.tweet_id = a.tweet_id) AS is_linked FROM analysis a)
)
SELECT check_name, n_checked, n_failed
FROM (FROM companies UNION ALL BY NAME FROM bars UNION ALL BY NAME FROM posts UNION ALL BY NAME FROM analyses)
UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE (n_checked))))
