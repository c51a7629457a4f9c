-- uses: labelled_facts
SELECT main_cat,
    row_number() OVER (PARTITION BY main_cat ORDER BY sum(amount) DESC, peer_id)::INT AS position,
    peer_id, coalesce(refined_name, original_name) AS display_name,
    sum(amount)::DECIMAL(20, 2) AS total, count(*) AS transaction_count
FROM labelled_facts JOIN dim_merchants USING (peer_id)
WHERE direction = 1 AND main_cat IS NOT NULL
GROUP BY main_cat, peer_id, display_name
QUALIFY position <= 10
