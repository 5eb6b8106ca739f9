WITH current AS (
    SELECT ticker, bar_time AS started_at, volume,
           if(abs(open_price) < 1e10, open_price, NULL) AS o, if(abs(close_price) < 1e10, close_price, NULL) AS c,
           if(abs(high_price) < 1e10, high_price, NULL) AS h, if(abs(low_price) < 1e10, low_price, NULL) AS l
    FROM {{timed_bars}}
    WHERE bar_interval = '5m' AND bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY fetched_at DESC, row_no DESC) = 1
)
SELECT ticker, date_trunc('hour', started_at - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE AS bar_time,
       arg_min(o, started_at) AS open_price, arg_max(c, started_at) AS close_price,
       max(h) AS high_price, min(l) AS low_price, sum(volume)::BIGINT AS volume, count(*) AS n_bars
FROM current
GROUP BY ALL
