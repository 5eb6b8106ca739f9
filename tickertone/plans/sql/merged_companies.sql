-- The company table after adding the watchlist, without its ids.
WITH newest AS (
    SELECT ticker, if(json_valid(info_json), info_json, NULL) AS profile
    FROM company_profiles
    WHERE ticker IN (SELECT ticker FROM watchlist) AND ticker NOT IN (SELECT ticker_symbol FROM company)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
), described AS (
    SELECT profile ->> 'longName' AS company_name, ticker, profile ->> 'sector' AS sector FROM newest
)
SELECT company_name, ticker_symbol, sector, false AS is_new FROM company
UNION ALL
SELECT *, true FROM described
WHERE length(ticker) <= 10 AND length(company_name) <= 255 AND coalesce(length(sector), 0) <= 100
