-- Trade messages that are no sound envelope but quote a price and a quantity.
-- uses: envelope_verdicts, extract_prices_and_quantities
SELECT
    provider, symbol, feed_type, seq, recv_ts,
    price_text::DOUBLE AS price,
    qty_text::DOUBLE AS qty
FROM envelope_verdicts JOIN extract_prices_and_quantities USING (provider, symbol, feed_type, seq)
WHERE feed_type = 'trades'
    AND reason IS NOT NULL
    AND regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(qty_text, '-?[0-9]+(\.[0-9]+)?')
