-- uses: labelled_facts, matched_merchants
SELECT trans_id, f.main_cat AS old_main_cat, m.main_cat AS new_main_cat, rule_rank
FROM labelled_facts f JOIN matched_merchants m USING (peer_id)
WHERE rule_rank IS NOT NULL AND f.main_cat IS DISTINCT FROM m.main_cat
