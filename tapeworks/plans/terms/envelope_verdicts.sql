-- Messages with the reason why they are no sound envelope, or null. Every value that a schema
-- asks for is listed with the JSON type it has and the kind of type it should have.
-- uses: json_messages, payload_elements, payload_entries
WITH wanted (place, feed_types, kind, paths) AS (
    VALUES
    ('envelope', NULL, 'text', ['$.channel', '$.type']),
    ('envelope', NULL, 'list', ['$.data']),
    ('element', NULL, 'object', ['$']),
    ('element', NULL, 'text', ['$.symbol', '$.timestamp']),
    ('element', ['trades'], 'number', ['$.price', '$.qty']),
    ('element', ['candles'], 'number', ['$.open', '$.high', '$.low', '$.close', '$.volume']),
    ('element', ['ticks'], 'number', [
        '$.ask', '$.ask_qty', '$.bid', '$.bid_qty', '$.bid_qyt', '$.change', '$.change_pct',
        '$.high', '$.last', '$.low', '$.volume', '$.vwap'
    ]),
    ('element', ['book', 'orders'], 'integer', ['$.checksum']),
    ('element', ['book', 'orders'], 'list', ['$.bids', '$.asks']),
    ('entry', NULL, 'object', ['$']),
    ('entry', ['book'], 'number', ['$.price', '$.qty']),
    ('entry', ['orders'], 'text', ['$.order_id', '$.timestamp']),
    ('entry', ['orders'], 'number', ['$.limit_price', '$.order_qty'])
),
nodes AS (
    SELECT provider, symbol, feed_type, seq, 'envelope' AS place, doc AS node FROM json_messages
    UNION ALL
    SELECT provider, symbol, feed_type, seq, 'element', element FROM payload_elements
    UNION ALL
    SELECT provider, symbol, feed_type, seq, 'entry', entry FROM payload_entries
),
found AS (
    SELECT *, coalesce(json_type(node, path), 'NULL') AS type
    FROM nodes JOIN (SELECT *, unnest(paths) AS path FROM wanted) USING (place)
    WHERE feed_types IS NULL OR list_contains(feed_types, feed_type)
),
faults AS (
    SELECT
        provider, symbol, feed_type, seq,
        bool_or(type <> 'NULL' AND CASE kind
            WHEN 'number' THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'integer'
                THEN type NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(node ->> path AS BIGINT) IS NULL
            WHEN 'list' THEN type <> 'ARRAY'
            WHEN 'object' THEN type <> 'OBJECT'
        END) AS is_mistyped,
        bool_or(if(
            path IN ('$.bid_qty', '$.bid_qyt'),
            coalesce(node ->> 'bid_qty', node ->> 'bid_qyt') IS NULL,
            type = 'NULL'
        )) AS is_incomplete
    FROM found
    GROUP BY ALL
)
SELECT
    provider, symbol, feed_type, seq, recv_ts, raw,
    CASE
        WHEN doc IS NULL OR is_mistyped THEN 'malformed'
        WHEN feed_type NOT IN ('trades', 'book', 'candles', 'orders', 'ticks') THEN 'malformed'
        WHEN (doc ->> 'data') IS NULL THEN 'no_data'
        WHEN is_incomplete THEN 'missing_field'
    END AS reason
FROM json_messages JOIN faults USING (provider, symbol, feed_type, seq)
