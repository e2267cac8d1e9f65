-- The data elements of sound envelopes.
-- uses: payload_elements, envelope_verdicts, provider_times
SELECT
    provider, e.symbol AS feed_symbol, seq, data_pos,
    element ->> 'symbol' AS symbol,
    msg_type, ts,
    element ->> 'timestamp' AS ts_raw,
    feed_type, recv_ts, element
FROM payload_elements AS e
SEMI JOIN (SELECT * FROM envelope_verdicts WHERE reason IS NULL)
    USING (provider, symbol, feed_type, seq)
LEFT JOIN provider_times ON provider_times.ts_raw = (element ->> 'timestamp')
