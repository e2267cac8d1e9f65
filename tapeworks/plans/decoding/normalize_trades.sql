-- The trade records, enveloped and compact.
-- uses: sound_elements, compact_trades
SELECT
    * EXCLUDE (feed_type, recv_ts, element),
    (element ->> 'price')::DOUBLE AS price,
    (element ->> 'qty')::DOUBLE AS qty
FROM sound_elements
WHERE feed_type = 'trades'
UNION ALL
SELECT provider, symbol, seq, 0, symbol, NULL, recv_ts, NULL, price, qty FROM compact_trades
