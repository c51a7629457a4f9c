-- uses: matched_merchants
SELECT original_name, count(DISTINCT peer_id) AS merchants, count(trans_id) AS facts,
    sum(if(direction = 1, amount, 0))::DECIMAL(20, 2) AS expense
FROM matched_merchants LEFT JOIN fact_transactions USING (peer_id)
WHERE rule_rank IS NULL
GROUP BY original_name
