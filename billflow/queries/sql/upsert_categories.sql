-- uses: labelled_records
WITH needed AS (
    SELECT main_cat, count(*) AS records, min(arrival) AS arrival
    FROM labelled_records
    WHERE main_cat IS NOT NULL
    GROUP BY main_cat
)
SELECT category_id, main_cat, sub_cat, is_essential, false AS is_new,
    if(category_id = min(category_id) OVER (PARTITION BY main_cat), coalesce(records, 0), 0)
        AS records
FROM dim_categories LEFT JOIN needed USING (main_cat)
UNION ALL
SELECT
    (SELECT coalesce(max(category_id), 0) FROM dim_categories)
        + row_number() OVER (ORDER BY arrival),
    main_cat, main_cat, 0, true, records
FROM needed ANTI JOIN dim_categories USING (main_cat)
