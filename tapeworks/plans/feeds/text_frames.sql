-- Each message once.
SELECT DISTINCT provider, symbol, feed_type, seq, recv_ts, raw
FROM frames
WHERE frame_kind = 'text' AND raw IS NOT NULL
