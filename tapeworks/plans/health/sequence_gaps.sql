-- The missing ranges between neighbouring frames.
SELECT
    provider, symbol, feed_type,
    seq + 1 AS gap_from,
    lead(seq) OVER feed - 1 AS gap_to,
    gap_to - seq AS n_missing,
    recv_ts AS before_ts,
    lead(recv_ts) OVER feed AS after_ts
FROM frames
WINDOW feed AS (PARTITION BY provider, symbol, feed_type ORDER BY seq)
QUALIFY n_missing > 0
