WITH marked AS (
    SELECT f.*, date <= training_end AS in_training
    FROM {{daily_features}} f
    JOIN (SELECT stock, max(date) AS training_end FROM {{chronological_split}} WHERE split = 'train' GROUP BY ALL)
      ON stock = stock_symbol
), known AS (SELECT * FROM marked WHERE in_training)
SELECT stock_symbol, date, in_training, (sentiment_value - s_low) / s_span AS scaled_sentiment,
       (moving_average - m_low) / m_span AS scaled_moving_average,
       (average_stock_price - p_low) / p_span AS scaled_price
FROM marked JOIN {{scaling_bounds}} USING (stock_symbol)
