"""Analytics jobs for stored trades, quotes and candles."""
