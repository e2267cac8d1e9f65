-- The level 2 records.
-- uses: sound_entries
SELECT
    * EXCLUDE (feed_type, entry, checksum),
    (entry ->> 'price')::DOUBLE AS price,
    (entry ->> 'qty')::DOUBLE AS qty,
    checksum
FROM sound_entries
WHERE feed_type = 'book'
