-- The bids and asks within the data elements of book and order messages, sound or not.
-- uses: payload_elements
SELECT
    * EXCLUDE (entries),
    unnest(entries) AS entry,
    (generate_subscripts(entries, 1) - 1)::INT AS level_pos
FROM (
    SELECT
        provider, symbol, feed_type, seq, data_pos,
        unnest(['bid', 'ask']) AS side,
        unnest([json_extract(element, '$.bids[*]'), json_extract(element, '$.asks[*]')]) AS entries
    FROM payload_elements
    WHERE feed_type IN ('book', 'orders')
)
