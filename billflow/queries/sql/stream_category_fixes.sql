-- uses: winning_fixes
SELECT trans_id, fix_id, f.category_id AS old_category_id, x.category_id
FROM fact_transactions f JOIN winning_fixes x USING (trans_id)
