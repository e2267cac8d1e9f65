-- The outline of every message.
-- uses: json_messages
SELECT
    provider, symbol, feed_type, seq,
    doc IS NOT NULL AS is_object,
    doc ->> 'channel' AS channel,
    doc ->> 'type' AS msg_type,
    if(json_type(doc, '$.data') = 'ARRAY', json_array_length(doc, '$.data')::INT, NULL)
        AS n_elements
FROM json_messages
