-- The level 2 and level 3 messages that replace their book.
SELECT * FROM (
    SELECT 'book' AS kind, * EXCLUDE (bids, asks) FROM book_messages
    UNION ALL
    SELECT 'order', * EXCLUDE (bids, asks) FROM order_messages
)
WHERE msg_type = 'snapshot'
