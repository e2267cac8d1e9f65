-- The stored trades after the landed ones are merged in.
-- uses: normalize_trades
WITH landed AS (
    SELECT provider, symbol, seq, data_pos, msg_type, ts, price, qty
    FROM normalize_trades
    WHERE symbol = feed_symbol
),
matched AS (SELECT * FROM landed SEMI JOIN trades USING (provider, symbol, seq, data_pos))
SELECT *, 'inserted' AS action FROM landed ANTI JOIN trades USING (provider, symbol, seq, data_pos)
UNION ALL
SELECT DISTINCT *, 'kept' FROM trades ANTI JOIN landed USING (provider, symbol, seq, data_pos)
UNION ALL
SELECT *, 'updated' FROM (SELECT * FROM matched EXCEPT SELECT * FROM trades)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM matched INTERSECT SELECT * FROM trades)
