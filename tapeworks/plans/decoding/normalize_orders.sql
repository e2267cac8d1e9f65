-- The level 3 records.
-- uses: sound_entries, provider_times
SELECT
    sound_entries.* EXCLUDE (feed_type, entry, checksum),
    entry ->> 'order_id' AS order_id,
    (entry ->> 'limit_price')::DOUBLE AS limit_price,
    (entry ->> 'order_qty')::DOUBLE AS order_qty,
    provider_times.ts AS order_ts,
    checksum
FROM sound_entries LEFT JOIN provider_times ON provider_times.ts_raw = (entry ->> 'timestamp')
WHERE feed_type = 'orders'
