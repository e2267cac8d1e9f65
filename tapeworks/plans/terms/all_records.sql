-- The origin and time of every record, of any feed type.
-- uses: sound_elements, sound_entries, compact_trades
SELECT provider, feed_symbol, feed_type, seq, symbol, ts
FROM sound_elements
WHERE feed_type NOT IN ('book', 'orders')
UNION ALL
SELECT provider, feed_symbol, feed_type, seq, symbol, ts FROM sound_entries
UNION ALL
SELECT provider, symbol, feed_type, seq, symbol, recv_ts FROM compact_trades
