-- Each feed's state events in order, with how long each state holds.
-- uses: read_feed_log
SELECT
    provider, symbol, feed_type, ts, event,
    event IN ('started', 'reconnected') AS is_up,
    row_number() OVER feed AS n,
    lead(ts) OVER feed AS next_ts,
    lead(event) OVER feed AS next_event
FROM read_feed_log
WHERE event <> 'error'
WINDOW feed AS (PARTITION BY provider, symbol, feed_type ORDER BY ts, log_id, line_no)
