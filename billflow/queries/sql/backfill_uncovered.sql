-- uses: matched_merchants
WITH uncovered AS (
    SELECT original_name,
        regexp_replace(original_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM matched_merchants
    WHERE rule_rank IS NULL
)
SELECT DISTINCT original_name AS keyword, '其他' AS main_cat
FROM uncovered
WHERE stripped IN (SELECT original_name FROM dim_merchants)
    AND length(stripped) > 1
    AND stripped != '...'
    AND NOT regexp_full_match(stripped, '[\w*-]{2}')
