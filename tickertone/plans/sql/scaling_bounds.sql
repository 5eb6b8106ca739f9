-- Low and span of each measure over the relation known.
SELECT stock_symbol,
       min(s) AS s_low, if(max(s) - min(s) < 1e-9, 1, max(s) - min(s)) AS s_span,
       min(m) AS m_low, if(max(m) - min(m) < 1e-9, 1, max(m) - min(m)) AS m_span,
       min(p) AS p_low, if(max(p) - min(p) < 1e-9, 1, max(p) - min(p)) AS p_span
FROM (SELECT stock_symbol, sentiment_value AS s, moving_average AS m, average_stock_price AS p FROM known)
GROUP BY stock_symbol
