-- The distinct trades that are fit for analysis, numbered per instrument by event time.
SELECT *, row_number() OVER (PARTITION BY provider, symbol ORDER BY ts, seq, data_pos) AS n
FROM (SELECT DISTINCT provider, symbol, seq, data_pos, ts, price, qty FROM trades)
WHERE ts IS NOT NULL AND isfinite(price) AND isfinite(qty) AND price > 0 AND qty > 0
