-- Each level 2 message with the top of its book afterwards.
-- uses: numbered_book_messages, levels_after
SELECT
    provider, symbol, seq, data_pos, ts, n,
    max(price) FILTER (side = 'bid') AS bid,
    arg_max(qty, price) FILTER (side = 'bid') AS bid_qty,
    min(price) FILTER (side = 'ask') AS ask,
    arg_min(qty, price) FILTER (side = 'ask') AS ask_qty
FROM numbered_book_messages LEFT JOIN levels_after USING (provider, symbol, n)
GROUP BY ALL
