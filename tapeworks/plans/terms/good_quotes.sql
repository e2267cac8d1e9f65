-- The distinct ticks that are quotes, numbered per instrument by event time.
SELECT
    *,
    (bid + ask) / 2 AS mid,
    row_number() OVER (PARTITION BY provider, symbol ORDER BY ts, seq, data_pos) AS n
FROM (SELECT DISTINCT * FROM ticks)
WHERE ts IS NOT NULL
    AND isfinite(bid) AND isfinite(ask) AND bid > 0 AND bid <= ask
    AND isfinite(bid_qty) AND isfinite(ask_qty) AND bid_qty >= 0 AND ask_qty >= 0
