-- The compact price text of every message.
-- uses: extract_prices_and_quantities
SELECT * EXCLUDE (qty_text) FROM extract_prices_and_quantities
