-- The tick records.
-- uses: sound_elements
SELECT
    * EXCLUDE (feed_type, recv_ts, element),
    (element ->> 'ask')::DOUBLE AS ask,
    (element ->> 'ask_qty')::DOUBLE AS ask_qty,
    (element ->> 'bid')::DOUBLE AS bid,
    coalesce(element ->> 'bid_qty', element ->> 'bid_qyt')::DOUBLE AS bid_qty,
    (element ->> 'change')::DOUBLE AS price_change,
    (element ->> 'change_pct')::DOUBLE AS change_pct,
    (element ->> 'high')::DOUBLE AS high,
    (element ->> 'last')::DOUBLE AS last_price,
    (element ->> 'low')::DOUBLE AS low,
    (element ->> 'volume')::DOUBLE AS volume,
    (element ->> 'vwap')::DOUBLE AS vwap
FROM sound_elements
WHERE feed_type = 'ticks'
