-- uses: reaching_fixes
SELECT trans_id, f.category_id AS old_category_id,
    if(fix_id IS NULL, f.category_id, x.category_id) AS category_id, fix_id
FROM fact_transactions f
LEFT JOIN (FROM reaching_fixes WHERE fix_kind = 'merchant_facts') x USING (trans_id)
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY fix_id DESC) = 1
