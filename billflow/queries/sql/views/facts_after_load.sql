-- uses: added_facts, last_labels, labelled_facts
SELECT trans_hash, trans_id, trade_time, trade_type, amount, direction, payment_method, status,
    original_name AS merchant_name, coalesce(l.main_cat, f.main_cat) AS main_cat,
    NULL::BIGINT AS first_file_id
FROM labelled_facts f
LEFT JOIN dim_merchants USING (peer_id)
LEFT JOIN last_labels l USING (trans_hash)
UNION ALL
SELECT trans_hash, trans_id, trade_time, trade_type, amount, direction, payment_method, status,
    merchant_name, main_cat, file_id
FROM added_facts JOIN last_labels USING (trans_hash)
