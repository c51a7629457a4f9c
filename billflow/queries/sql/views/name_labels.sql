-- uses: answers
WITH ruled AS (
    SELECT counterparty, arg_min(main_cat, rule_rank) AS main_cat
    FROM (SELECT DISTINCT coalesce(counterparty, '') AS counterparty FROM bill_rows)
    LEFT JOIN keyword_rules ON contains(counterparty, keyword)
    GROUP BY counterparty
)
SELECT counterparty, coalesce(r.main_cat, a.main_cat) AS main_cat,
    CASE WHEN r.main_cat IS NOT NULL THEN 'rule' WHEN a.main_cat IS NULL THEN 'none'
        ELSE 'model' END AS source
FROM ruled r LEFT JOIN (FROM answers WHERE is_latest) a ON merchant_name = counterparty
