-- uses: winning_fixes
SELECT main_cat, sum(amount)::DECIMAL(20, 2) AS total_amount, count(*) AS transaction_count
FROM fact_transactions f
LEFT JOIN winning_fixes x USING (trans_id)
JOIN dim_categories c ON c.category_id = if(fix_id IS NULL, f.category_id, x.category_id)
WHERE direction = 1
GROUP BY main_cat
