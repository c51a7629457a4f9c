WITH unquoted AS (
    SELECT *, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$' AS outer_space,
        replace(regexp_replace(reply, outer_space, '', 'g'), '"', '') AS text
    FROM model_replies
), cut AS (
    SELECT *,
        CASE WHEN regexp_matches(text, '[\n，,。:：]')
            THEN regexp_replace(regexp_extract(text, '^[^\n，,。:：]*'), outer_space, '', 'g')
            ELSE text
        END AS stated
    FROM unquoted
)
SELECT call_id, merchant_name,
    CASE WHEN reply IS NOT NULL THEN coalesce(t.main_cat, '其他') END AS main_cat,
    CASE WHEN reply IS NULL THEN 'failed' WHEN t.main_cat IS NULL THEN 'fallback'
        ELSE 'accepted' END AS outcome,
    call_id = max(call_id) OVER (PARTITION BY merchant_name) AS is_latest
FROM cut LEFT JOIN taxonomy t ON t.main_cat = stated
