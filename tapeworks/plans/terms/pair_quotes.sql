-- The quotes of symbols that name two different assets.
-- uses: good_quotes
SELECT *, split_part(symbol, '/', 1) AS base, split_part(symbol, '/', 2) AS quote
FROM good_quotes
WHERE regexp_full_match(symbol, '[^/]+/[^/]+') AND base <> quote
