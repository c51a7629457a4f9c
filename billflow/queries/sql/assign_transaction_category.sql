-- uses: labelled_facts, last_labels
SELECT trans_id, amount, peer_id, f.main_cat AS old_main_cat,
    coalesce(l.main_cat, f.main_cat) AS main_cat, l.main_cat IS NOT NULL AS assigned
FROM labelled_facts f JOIN last_labels l USING (trans_hash)
