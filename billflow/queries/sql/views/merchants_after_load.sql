-- uses: valid_records
SELECT peer_id, original_name, refined_name, category_id, false AS is_new FROM dim_merchants
UNION ALL
SELECT
    (SELECT coalesce(max(peer_id), 0) FROM dim_merchants)
        + row_number() OVER (ORDER BY min(arrival)),
    arg_min(counterparty, arrival), NULL, NULL, true
FROM valid_records
ANTI JOIN dim_merchants ON name_key(counterparty) = name_key(original_name)
GROUP BY name_key(counterparty)
