-- Every level and order resting at the time of each instrument's largest trade of each day.
-- uses: good_trades, entries_by_kind, snapshots_by_kind
WITH largest AS (
    SELECT provider, symbol, ts AS as_of, seq AS trade_seq, price AS trade_price, qty AS trade_qty
    FROM good_trades
    QUALIFY 1 = row_number() OVER (
        PARTITION BY provider, symbol, ts::DATE ORDER BY qty DESC, seq, data_pos
    )
),
resets AS (
    SELECT kind, provider, symbol, as_of, max([seq, data_pos]) AS reset
    FROM snapshots_by_kind JOIN largest USING (provider, symbol)
    WHERE ts <= as_of
    GROUP BY ALL
)
SELECT
    kind, provider, symbol, as_of, side, price, order_id, qty, seq AS last_seq,
    trade_seq, trade_price, trade_qty
FROM entries_by_kind
JOIN largest USING (provider, symbol)
LEFT JOIN resets USING (kind, provider, symbol, as_of)
WHERE ts <= as_of AND (reset IS NULL OR [seq, data_pos] >= reset)
QUALIFY qty > 0 AND 1 = row_number() OVER (
    PARTITION BY kind, provider, symbol, as_of, order_id,
        if(kind = 'book', side, NULL), if(kind = 'book', price, NULL)
    ORDER BY seq DESC, data_pos DESC, side = 'ask' DESC, level_pos DESC
)
