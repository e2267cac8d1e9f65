-- Each instrument's last quote at every instant at which it has one.
-- uses: good_quotes
SELECT * FROM good_quotes QUALIFY n = max(n) OVER (PARTITION BY provider, symbol, ts)
