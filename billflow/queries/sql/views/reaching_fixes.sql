SELECT f.trans_id, fix_id, fix_kind, x.category_id
FROM fact_transactions f JOIN category_fixes x USING (peer_id)
WHERE fix_kind = 'merchant_facts'
    AND (x.category_id IS NULL OR x.category_id IN (SELECT category_id FROM dim_categories))
UNION ALL
SELECT trans_id, fix_id, fix_kind,
    (SELECT min(c.category_id) FROM dim_categories c WHERE c.main_cat = x.main_cat)
FROM fact_transactions JOIN category_fixes x USING (trans_id)
WHERE fix_kind = 'transaction'
