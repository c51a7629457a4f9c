-- uses: labelled_records
WITH given AS (
    SELECT name_key(counterparty) AS plain_name, arg_max(main_cat, arrival) AS main_cat
    FROM labelled_records
    WHERE main_cat IS NOT NULL
    GROUP BY plain_name
)
SELECT peer_id, c.main_cat AS old_main_cat, coalesce(g.main_cat, c.main_cat) AS main_cat,
    g.main_cat IS NOT NULL AS assigned
FROM dim_merchants
LEFT JOIN dim_categories c USING (category_id)
LEFT JOIN given g ON plain_name = name_key(original_name)
