-- Each symbol's five most correlated peers.
-- uses: symbol_correlations
SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer)::INT AS peer_rank,
    peer, correlation, n_hours
FROM symbol_correlations
QUALIFY peer_rank <= 5
