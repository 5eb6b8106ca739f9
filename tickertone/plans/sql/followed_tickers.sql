SELECT ticker_symbol FROM {{merged_companies}} WHERE ticker_symbol IN (SELECT ticker FROM watchlist)
