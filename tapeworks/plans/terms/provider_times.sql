-- The instant that each readable timestamp text stands for.
-- uses: payload_elements, payload_entries
SELECT ts_raw, TRY_CAST(regexp_replace(ts_raw, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS ts
FROM (
    SELECT element ->> 'timestamp' AS ts_raw FROM payload_elements
    UNION
    SELECT entry ->> 'timestamp' FROM payload_entries
)
WHERE regexp_full_match(
    ts_raw,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
)
