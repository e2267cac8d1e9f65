-- The data elements of all JSON objects, sound or not.
-- uses: json_messages
SELECT
    * EXCLUDE (elements),
    unnest(elements) AS element,
    (generate_subscripts(elements, 1) - 1)::INT AS data_pos
FROM (
    SELECT
        provider, symbol, feed_type, seq, recv_ts,
        doc ->> 'type' AS msg_type,
        json_extract(doc, '$.data[*]') AS elements
    FROM json_messages
)
