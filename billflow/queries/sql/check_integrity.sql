WITH entries AS (
    SELECT 'fact_transactions' AS table_name, trans_id AS row_id, * FROM fact_transactions
    UNION ALL BY NAME
    SELECT 'curated_transactions' AS table_name, entry_id AS row_id, * FROM curated_transactions
)
SELECT table_name, row_id, 'missing_value' AS problem
FROM entries WHERE trade_time IS NULL OR amount IS NULL OR trans_hash IS NULL
UNION ALL
SELECT table_name, row_id, 'duplicate_hash'
FROM entries QUALIFY count(trans_hash) OVER (PARTITION BY trans_hash) > 1
UNION ALL
SELECT table_name, row_id, 'unknown_merchant'
FROM entries ANTI JOIN dim_merchants USING (peer_id) WHERE peer_id IS NOT NULL
UNION ALL
SELECT table_name, row_id, 'unknown_category'
FROM entries ANTI JOIN dim_categories USING (category_id) WHERE category_id IS NOT NULL
UNION ALL
SELECT 'dim_merchants', peer_id, 'unknown_category'
FROM dim_merchants ANTI JOIN dim_categories USING (category_id) WHERE category_id IS NOT NULL
UNION ALL
SELECT 'dim_merchants', peer_id, 'duplicate_name'
FROM dim_merchants QUALIFY count(*) OVER (PARTITION BY name_key(original_name)) > 1
UNION ALL
SELECT 'dim_categories', category_id, 'duplicate_label'
FROM dim_categories QUALIFY count(*) OVER (PARTITION BY main_cat) > 1
