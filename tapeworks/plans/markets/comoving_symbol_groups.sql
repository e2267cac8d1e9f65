-- The symbols that each symbol reaches through correlations of at least 0.7.
-- uses: good_quotes, symbol_correlations
WITH RECURSIVE reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM good_quotes
    UNION
    SELECT reach.symbol, link.peer
    FROM reach JOIN symbol_correlations AS link ON link.symbol = reach.reached
    WHERE correlation >= 0.7
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
