-- The usable entries of level 2 and level 3 messages in one layout. A level has an empty order_id.
-- uses: stored_levels, stored_orders
SELECT * FROM (
    SELECT 'book' AS kind, * EXCLUDE (entry), '' AS order_id, entry.price, entry.qty
    FROM stored_levels
    UNION ALL
    SELECT 'order', * EXCLUDE (entry), entry.order_id, entry.limit_price, entry.order_qty
    FROM stored_orders
)
WHERE order_id IS NOT NULL AND isfinite(price) AND isfinite(qty)
