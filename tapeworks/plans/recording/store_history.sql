-- What the stored tables hold of each feed after the landed messages are added to empty ones.
-- uses: sound_elements, compact_trades
SELECT
    provider, symbol, feed_type,
    count(*) AS n_rows,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    max(ts) AS last_ts
FROM (
    SELECT provider, symbol, feed_type, seq, ts FROM sound_elements WHERE symbol = feed_symbol
    UNION ALL
    SELECT provider, symbol, feed_type, seq, recv_ts FROM compact_trades
)
GROUP BY ALL
