-- The replay of 27 and 28 March 2025. A replay level's name spells the kinds that it covers.
-- uses: normalized_messages
WITH records AS (
    SELECT DISTINCT
        date_trunc(resolution, m.ts) AS ts,
        provider, symbol, kind, seq, data_pos, side, level_pos,
        CASE kind WHEN 'tick' THEN last_price WHEN 'candle' THEN close_price ELSE m.price END
            AS price,
        if(kind IN ('tick', 'candle'), volume, m.qty) AS qty
    FROM normalized_messages AS m JOIN capabilities USING (provider)
    WHERE m.ts::DATE IN (DATE '2025-03-27', DATE '2025-03-28')
        AND resolution IN ('Second', 'Millisecond', 'Microsecond')
        AND replay_level IN (
            'CandlesOnly', 'TickOnly', 'TickAndBook', 'TickBookAndTrade', 'TickBookTradeAndOrder'
        )
        AND contains(lower(replay_level), kind)
)
SELECT
    row_number() OVER (ORDER BY ts, provider, symbol, kind, seq, data_pos, side, level_pos)
        AS replay_pos,
    *
FROM records
