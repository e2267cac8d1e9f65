-- Messages with doc, their text as JSON if it is one strict object. DuckDB's parser also takes
-- NaN, infinities and trailing commas, so those are looked for outside the strings.
-- uses: text_frames
SELECT
    *,
    CASE
        WHEN json_valid(raw)
            AND regexp_matches(raw, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            )
        THEN raw::JSON
    END AS doc
FROM text_frames
