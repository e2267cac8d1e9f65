-- The compact quantity text of every message.
-- uses: extract_prices_and_quantities
SELECT * EXCLUDE (price_text) FROM extract_prices_and_quantities
