WITH accepted AS (
    FROM category_fixes
    WHERE fix_kind = 'merchant'
        AND (category_id IS NULL OR category_id IN (SELECT category_id FROM dim_categories))
)
SELECT m.peer_id, m.category_id AS old_category_id,
    if(fix_id IS NULL, m.category_id, x.category_id) AS category_id, fix_id
FROM dim_merchants m
LEFT JOIN accepted x
    ON name_key(m.original_name) = name_key(x.original_name)
QUALIFY row_number() OVER (PARTITION BY m.peer_id ORDER BY fix_id DESC) = 1
