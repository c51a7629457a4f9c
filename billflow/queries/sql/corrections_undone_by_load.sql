-- uses: winning_fixes, last_labels
SELECT trans_id, fix_id, c.main_cat AS corrected_main_cat, l.main_cat AS loaded_main_cat
FROM winning_fixes x
JOIN fact_transactions USING (trans_id)
JOIN last_labels l USING (trans_hash)
LEFT JOIN dim_categories c ON c.category_id = x.category_id
WHERE l.main_cat IS NOT NULL AND l.main_cat IS DISTINCT FROM c.main_cat
