-- uses: first_records, merchants_after_load
WITH found AS (
    SELECT name_key(original_name) AS plain_name, min(peer_id) AS peer_id,
        arg_min(original_name, peer_id) AS merchant_name
    FROM merchants_after_load
    GROUP BY plain_name
)
SELECT *,
    (SELECT coalesce(max(trans_id), 0) FROM fact_transactions)
        + row_number() OVER (ORDER BY arrival) AS trans_id
FROM first_records JOIN found ON plain_name = name_key(counterparty)
WHERE trans_hash NOT IN (SELECT trans_hash FROM fact_transactions)
