-- The rows of a forecast, without their predictions.
WITH samples AS {{chronological_split}}
SELECT date, target AS actual, stock, split FROM samples
UNION ALL
SELECT forecast_date, NULL, stock, 'forecast' FROM {{forecast_inputs}} SEMI JOIN samples USING (stock) WHERE step = 1
