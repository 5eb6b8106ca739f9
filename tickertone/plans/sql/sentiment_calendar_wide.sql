SELECT date,
       max(sentiment_value) FILTER (stock_symbol = 'ZQVO') AS zqvo,
       max(sentiment_value) FILTER (stock_symbol = 'QXLM') AS qxlm,
       max(sentiment_value) FILTER (stock_symbol = 'JVRK') AS jvrk
FROM {{sentiment_calendar}}
WHERE stock_symbol IN ('ZQVO', 'QXLM', 'JVRK')
GROUP BY date
ORDER BY date
