-- The candle records.
-- uses: sound_elements
SELECT
    * EXCLUDE (feed_type, recv_ts, element),
    (element ->> 'open')::DOUBLE AS open_price,
    (element ->> 'high')::DOUBLE AS high,
    (element ->> 'low')::DOUBLE AS low,
    (element ->> 'close')::DOUBLE AS close_price,
    (element ->> 'volume')::DOUBLE AS volume
FROM sound_elements
WHERE feed_type = 'candles'
