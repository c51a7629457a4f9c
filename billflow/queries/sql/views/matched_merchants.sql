SELECT peer_id, original_name, rule_rank, keyword, main_cat, sub_cat, is_essential
FROM dim_merchants LEFT JOIN keyword_rules ON contains(original_name, keyword)
QUALIFY row_number() OVER (PARTITION BY peer_id ORDER BY rule_rank) = 1
