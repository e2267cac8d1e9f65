-- Every bid and ask of the stored level 2 messages, copies included.
SELECT
    * EXCLUDE (entries),
    (generate_subscripts(entries, 1) - 1)::INT AS level_pos,
    unnest(entries) AS entry
FROM (
    SELECT * EXCLUDE (bids, asks), unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS entries
    FROM book_messages
)
