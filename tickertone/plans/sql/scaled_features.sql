WITH known AS {{daily_features}}
SELECT stock_symbol, date, (sentiment_value - s_low) / s_span AS scaled_sentiment,
       (moving_average - m_low) / m_span AS scaled_moving_average,
       (average_stock_price - p_low) / p_span AS scaled_price, p_low AS price_low, p_span AS price_span
FROM known JOIN {{scaling_bounds}} USING (stock_symbol)
