-- The bids and asks of sound envelopes.
-- uses: sound_elements, payload_entries
SELECT
    provider, feed_symbol, seq, data_pos, side, level_pos, symbol, msg_type, ts, ts_raw,
    feed_type, entry,
    (element ->> 'checksum')::BIGINT AS checksum
FROM sound_elements
JOIN (SELECT * RENAME (symbol AS feed_symbol) FROM payload_entries)
    USING (provider, feed_symbol, feed_type, seq, data_pos)
