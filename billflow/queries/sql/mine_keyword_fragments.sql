WITH found AS (
    SELECT DISTINCT peer_id, main_cat, substr(original_name, place, width) AS fragment
    FROM dim_merchants JOIN dim_categories USING (category_id),
        range(2, 5) widths(width),
        range(1, length(original_name) - width + 2) places(place)
)
SELECT fragment, main_cat, sum(count(*)) OVER (PARTITION BY fragment)::BIGINT AS support,
    count(*) AS hits, hits / support AS purity
FROM found
GROUP BY fragment, main_cat
QUALIFY support >= 4 AND hits * 5 >= support * 4
