-- The messages that are neither a sound envelope nor a compact trade.
-- uses: envelope_verdicts, compact_trades
SELECT provider, symbol, feed_type, seq, recv_ts, reason, raw
FROM envelope_verdicts ANTI JOIN compact_trades USING (provider, symbol, feed_type, seq)
WHERE reason IS NOT NULL
