WITH checked AS (
    SELECT *,
        CASE
            WHEN trade_time IS NULL OR amount IS NULL OR trans_hash IS NULL THEN 'missing_value'
            WHEN greatest(length(trans_hash), length(trade_type), length(payment_method)) > 32
                OR length(status) > 16
                OR greatest(length(product_desc), length(raw_note)) > 256 THEN 'too_long'
            WHEN peer_id IS NOT NULL
                AND peer_id NOT IN (SELECT peer_id FROM dim_merchants) THEN 'unknown_merchant'
            WHEN category_id IS NOT NULL
                AND category_id NOT IN (SELECT category_id FROM dim_categories)
                THEN 'unknown_category'
            WHEN trans_hash IN (SELECT trans_hash FROM fact_transactions) THEN 'duplicate'
        END AS fault
    FROM curated_transactions
), loaded AS (
    SELECT *,
        (SELECT coalesce(max(trans_id), 0) FROM fact_transactions)
            + row_number() OVER (ORDER BY entry_id) AS trans_id
    FROM checked
    WHERE entry_id IN (SELECT min(entry_id) FROM checked WHERE fault IS NULL GROUP BY trans_hash)
)
SELECT entry_id, coalesce(c.fault, if(trans_id IS NULL, 'duplicate', 'loaded')) AS outcome,
    trans_id, l.trans_hash, l.amount, l.raw_note
FROM checked c LEFT JOIN loaded l USING (entry_id)
