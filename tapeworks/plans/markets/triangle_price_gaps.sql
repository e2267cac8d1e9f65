-- Direct rates against those implied through a third asset.
-- uses: pair_quotes
WITH mids AS (
    SELECT
        base, quote, date_trunc('minute', ts) AS minute_start,
        last(mid ORDER BY ts, provider, seq, data_pos) AS mid
    FROM pair_quotes
    GROUP BY ALL
)
SELECT
    ab.minute_start, ab.base AS base_asset, ab.quote AS via_asset, bc.quote AS quote_asset,
    ac.mid AS direct_rate,
    ab.mid * bc.mid AS implied_rate,
    implied_rate / direct_rate AS ratio
FROM mids AS ab
JOIN mids AS bc ON bc.minute_start = ab.minute_start AND bc.base = ab.quote
JOIN mids AS ac ON ac.minute_start = ab.minute_start AND ac.base = ab.base AND ac.quote = bc.quote
