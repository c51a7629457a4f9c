-- uses: matched_merchants
SELECT rule_rank, keyword,
    (SELECT count(*) FROM dim_merchants WHERE contains(original_name, r.keyword))
        AS matched_merchants,
    (SELECT count(*) FROM matched_merchants m WHERE m.rule_rank = r.rule_rank) AS won_merchants,
    (
        SELECT count(*)
        FROM matched_merchants m JOIN fact_transactions USING (peer_id)
        WHERE m.rule_rank = r.rule_rank
    ) AS won_facts
FROM keyword_rules r
