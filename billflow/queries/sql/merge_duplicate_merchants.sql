WITH counted AS (
    SELECT peer_id, original_name, count(trans_id) AS facts_before
    FROM dim_merchants LEFT JOIN fact_transactions USING (peer_id)
    GROUP BY ALL
)
SELECT peer_id, min(peer_id) OVER namesakes AS survivor_id, facts_before,
    if(peer_id = survivor_id, sum(facts_before) OVER namesakes, 0)::BIGINT AS facts_after
FROM counted
WINDOW namesakes AS (PARTITION BY name_key(original_name))
