-- uses: labelled_facts
SELECT coalesce(c.main_cat, 'none') AS merchant_label, coalesce(f.main_cat, 'none') AS fact_label,
    count(*) AS facts, count(DISTINCT peer_id) AS merchants,
    sum(if(direction = 1, amount, 0))::DECIMAL(20, 2) AS expense
FROM labelled_facts f
JOIN dim_merchants m USING (peer_id)
LEFT JOIN dim_categories c ON c.category_id = m.category_id
WHERE merchant_label != fact_label
GROUP BY ALL
