-- Book, order and tick messages that are no snapshot.
-- uses: json_messages
SELECT * EXCLUDE (doc)
FROM json_messages
WHERE feed_type IN ('book', 'orders', 'ticks') AND (doc ->> 'type') IS DISTINCT FROM 'snapshot'
