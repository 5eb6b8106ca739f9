SELECT *,
       CASE WHEN regexp_full_match(datetime_text, '[A-Za-z]{3}-\d\d-\d\d \d\d:\d\d')
            THEN try_strptime(datetime_text, '%b-%d-%y %H:%M') END AS bar_time,
       len([p FOR p IN [open_price, close_price, high_price, low_price]
            IF NOT isnan(p) AND abs(p) >= 9999999999.995]) > 0 AS overflows
FROM raw_bars
